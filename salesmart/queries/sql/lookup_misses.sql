WITH misses AS (
    SELECT 'customer' AS dimension, customer_id AS lookup_value, sales_amount, order_date
    FROM $conform_order_lines ANTI JOIN $build_dim_customer USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, sales_amount, order_date
    FROM $conform_order_lines ANTI JOIN $build_dim_product USING (product_id)
    UNION ALL
    SELECT 'location', country, sales_amount, order_date
    FROM $conform_order_lines WHERE country NOT IN ('United States', 'Ireland', 'United Kingdom')
)
SELECT dimension, lookup_value, count(*) AS line_count,
       sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM misses
WHERE lookup_value IS NOT NULL
GROUP BY ALL
