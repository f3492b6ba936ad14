WITH checks(source_name, reason) AS (VALUES
    ('orders', 'too_long'), ('orders', 'out_of_range'),
    ('customers', 'too_long'), ('customers', 'conflicting_id'),
    ('products', 'too_long'), ('products', 'not_a_number'),
    ('products', 'out_of_range'), ('products', 'conflicting_id')
), found AS (
    SELECT source_name, reason FROM $rejected_rows
    UNION ALL
    SELECT 'customers', 'conflicting_id' FROM $accepted_customers
    WHERE record.customer_id IS NOT NULL
    GROUP BY record.customer_id HAVING count(DISTINCT record) > 1
    UNION ALL
    SELECT 'products', 'conflicting_id' FROM $accepted_products
    WHERE record.product_id IS NOT NULL
    GROUP BY record.product_id HAVING count(DISTINCT (record, unrounded)) > 1
)
SELECT source_name, reason, count(found.reason) AS violations,
       sum(violations) OVER () = 0 AS load_allowed
FROM checks LEFT JOIN found USING (source_name, reason)
GROUP BY source_name, reason
