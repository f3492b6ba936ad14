WITH dates AS (SELECT * FROM $raw_cells WHERE column_name = 'order_date')
SELECT year(as_date)::VARCHAR AS bucket, count(*) AS line_count
FROM dates WHERE as_date IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'missing', count(*) FROM dates WHERE cell IS NULL
UNION ALL SELECT 'unreadable', count(cell) FROM dates WHERE as_date IS NULL
