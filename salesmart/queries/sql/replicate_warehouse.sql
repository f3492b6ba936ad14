SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM replica_sales) AS rows_before,
       count(*) AS rows_copied, min(sale_id) AS min_key, max(sale_id) AS max_key,
       sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM fact_sales
UNION ALL
SELECT 'dim_date', 0, count(*), min(date_id), max(date_id), NULL FROM dim_date
UNION ALL
SELECT 'dim_location', 0, count(*), min(location_id), max(location_id), NULL FROM dim_location
UNION ALL
SELECT 'dim_customer', 0, count(*), min(customer_sk), max(customer_sk), NULL FROM dim_customer
UNION ALL
SELECT 'dim_product', 0, count(*), min(product_sk), max(product_sk), NULL FROM dim_product
