WITH starts AS (
    SELECT * FROM $accepted_customers
    WHERE record.customer_id IS NOT NULL
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY record.customer_id ORDER BY received_at, line_no)
)
SELECT record.*,
       (row_number() OVER in_time)::INTEGER AS version_no,
       received_at AT TIME ZONE 'UTC' AS valid_from,
       lead(received_at) OVER in_time AT TIME ZONE 'UTC' AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY record.customer_id ORDER BY received_at, line_no)
