SELECT line_no, order_id, order_date,
       strftime(order_date, '%Y%m%d')::BIGINT AS date_id,
       customer_id, product_id, country,
       TRY_CAST(round(quantity) AS INTEGER) AS quantity,
       TRY_CAST(round(unit_price, 2) AS DECIMAL(10, 2)) AS unit_price,
       TRY_CAST(round(sales_amount, 2) AS DECIMAL(10, 2)) AS sales_amount,
       TRY_CAST(round(profit, 2) AS DECIMAL(10, 2)) AS profit,
       TRY_CAST(round(profit_margin, 4) AS DECIMAL(10, 4)) AS profit_margin
FROM $exact_orders
WHERE line_no NOT IN (SELECT line_no FROM $rejected_rows WHERE source_name = 'orders')
