-- The cleaned order lines with exact numbers, undated ones included.
SELECT line_no, received_at,
       cells['order_id'] AS order_id,
       dates['order_date'] AS order_date,
       cells['customer_id'] AS customer_id,
       cells['product_id'] AS product_id,
       cells['country'] AS country,
       nullif(cells['email'], '0') AS email,
       numbers['quantity'] AS quantity,
       numbers['size_kg'] AS size_kg,
       numbers['unit_price'] AS unit_price,
       numbers['sales_amount'] AS sales_amount,
       coalesce(numbers['profit'], 0) AS profit,
       coalesce(numbers['profit_margin'], 0)
           * CASE WHEN numbers['profit_margin'] > 1 THEN 0.01 ELSE 1.00 END AS profit_margin
FROM $raw_records
WHERE source_name = 'orders'
