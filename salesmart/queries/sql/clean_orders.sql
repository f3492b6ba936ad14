SELECT line_no, order_id, order_date, customer_id, product_id, country, email,
       COLUMNS(['quantity', 'size_kg', 'unit_price', 'sales_amount', 'profit', 'profit_margin'])
           ::VARCHAR::DOUBLE
FROM $exact_orders
WHERE order_date IS NOT NULL
