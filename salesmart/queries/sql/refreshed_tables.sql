-- The size of each table after a full refresh.
SELECT 'fact_sales' AS table_name, count(*) AS total_rows, sum(sales_amount) AS total_sales
FROM $build_fact_sales
UNION ALL SELECT 'dim_date', count(*), NULL FROM $build_dim_date
UNION ALL SELECT 'dim_location', 3, NULL
UNION ALL SELECT 'dim_customer', count(*), NULL FROM $build_dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM $build_dim_product
