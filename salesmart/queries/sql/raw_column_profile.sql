WITH deliveries AS (
    SELECT 'orders' AS source_name, line_no FROM raw_orders
    UNION ALL SELECT 'customers', line_no FROM raw_customers
    UNION ALL SELECT 'products', line_no FROM raw_products
), declared AS (
    SELECT table_name, table_name[5:] AS source_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_products') AND data_type = 'VARCHAR'
)
SELECT table_name, column_name,
       count(line_no) AS total_rows,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS total_columns,
       count(line_no) - count(cell) AS missing_cells,
       count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length
FROM declared
LEFT JOIN (SELECT * FROM $raw_cells JOIN deliveries USING (source_name, line_no))
    USING (source_name, column_name)
GROUP BY table_name, column_name
