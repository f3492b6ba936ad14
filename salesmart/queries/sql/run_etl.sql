WITH report AS (
    SELECT 'year' AS kind, (date_id // 10000)::VARCHAR AS subject, count(*) AS total_rows,
           sum(sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM $build_fact_sales
    GROUP BY ALL
    UNION ALL
    SELECT 'table', table_name, total_rows, NULL FROM $refreshed_tables
)
SELECT unnest(['warehouse', 'replica']) AS store_name, * FROM report
