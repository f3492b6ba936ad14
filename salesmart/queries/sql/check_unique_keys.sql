WITH keyed(table_name, column_name, key_value, content) AS (
    SELECT 'fact_sales', 'sale_id', sale_id::VARCHAR, to_json(t) FROM fact_sales t
    UNION ALL SELECT 'replica_sales', 'sale_id', sale_id, to_json(t) FROM replica_sales t
    UNION ALL SELECT 'dim_date', 'date_id', date_id, to_json(t) FROM dim_date t
    UNION ALL SELECT 'dim_location', 'location_id', location_id, to_json(t) FROM dim_location t
    UNION ALL SELECT 'dim_location', 'country', country, to_json(t) FROM dim_location t
    UNION ALL SELECT 'dim_customer', 'customer_sk', customer_sk, to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id, to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_product', 'product_sk', product_sk, to_json(t) FROM dim_product t
    UNION ALL SELECT 'dim_product', 'product_id', product_id, to_json(t) FROM dim_product t
    UNION ALL
    SELECT DISTINCT 'raw_' || source_name, source_name[:-2] || '_id' AS id_column,
           cells[id_column], to_json(list_sort(map_entries(cells)))
    FROM $raw_records WHERE source_name <> 'orders'
)
SELECT table_name, column_name, key_value, count(*) AS occurrences,
       count(DISTINCT content) AS versions
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
