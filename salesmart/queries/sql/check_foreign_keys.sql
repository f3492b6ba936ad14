WITH facts AS (
    SELECT 'fact_sales' AS table_name, * FROM fact_sales
    UNION ALL SELECT 'replica_sales', * FROM replica_sales
), orphans(table_name, column_name, key_value, sale_id) AS (
    SELECT table_name, 'date_id', date_id, sale_id
    FROM facts ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT table_name, 'customer_sk', customer_sk, sale_id
    FROM facts ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL SELECT table_name, 'product_sk', product_sk, sale_id
    FROM facts ANTI JOIN dim_product USING (product_sk)
    UNION ALL SELECT table_name, 'location_id', location_id, sale_id
    FROM facts ANTI JOIN dim_location USING (location_id)
)
SELECT table_name, column_name, key_value, count(*) AS orphan_rows, min(sale_id) AS first_sale_id
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
