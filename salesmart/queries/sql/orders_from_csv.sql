SELECT line_no, raw_orders.received_at AT TIME ZONE 'UTC' AS received_at,
       cells['order_id'] AS order_id,
       cells['order_date'] AS order_date,
       cells['customer_id'] AS customer_id,
       cells['product_id'] AS product_id,
       cells['quantity'] AS quantity,
       cells['email'] AS email,
       cells['country'] AS country,
       cells['size_kg'] AS size_kg,
       cells['unit_price'] AS unit_price,
       cells['sales_amount'] AS sales_amount,
       cells['profit'] AS profit,
       cells['profit_margin'] AS profit_margin
FROM raw_orders JOIN $raw_records USING (line_no)
WHERE source_name = 'orders'
