WITH latest AS (
    SELECT first(record ORDER BY received_at DESC, line_no DESC) AS newest,
           min(line_no) AS first_line
    FROM $accepted_products
    GROUP BY record.product_id, CASE WHEN record.product_id IS NULL THEN record END
)
SELECT row_number() OVER (ORDER BY first_line) AS product_sk, newest.*
FROM latest
