SELECT record.*, line_no, c.received_at AT TIME ZONE 'UTC' AS received_at
FROM $accepted_customers c
WHERE record.customer_id IS NOT NULL
QUALIFY row_number() OVER
    (PARTITION BY record.customer_id ORDER BY c.received_at DESC, line_no DESC) = 1
