SELECT 'raw_orders' AS table_name, count(*) AS total_rows, 14 AS total_columns FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*), 11 FROM raw_customers
UNION ALL SELECT 'raw_products', count(*), 9 FROM raw_products
UNION ALL SELECT 'dim_date', count(*), 9 FROM dim_date
UNION ALL SELECT 'dim_location', count(*), 4 FROM dim_location
UNION ALL SELECT 'dim_customer', count(*), 10 FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 10 FROM dim_product
UNION ALL SELECT 'fact_sales', count(*), 11 FROM fact_sales
UNION ALL SELECT 'sales_view', count(*), 16 FROM $sales_view
