WITH latest AS (
    SELECT first(record ORDER BY received_at DESC, line_no DESC) AS newest,
           min(line_no) AS first_line
    FROM $accepted_customers
    GROUP BY record.customer_id, CASE WHEN record.customer_id IS NULL THEN record END
)
SELECT row_number() OVER (ORDER BY first_line) AS customer_sk, newest.*
FROM latest
