WITH filled AS (
    SELECT f.* REPLACE (
               coalesce(f.customer_sk, (
                   SELECT min(c.customer_sk) FROM $upsert_dim_customer c
                   WHERE c.customer_id = l.customer_id
               )) AS customer_sk,
               coalesce(f.product_sk, (
                   SELECT min(p.product_sk) FROM $upsert_dim_product p
                   WHERE p.product_id = l.product_id
               )) AS product_sk
           ),
           f.customer_sk IS NOT NULL AND f.product_sk IS NOT NULL AS had_both
    FROM $stream_fact_load f JOIN $conform_order_lines l ON f.line_no = l.line_no
)
SELECT * EXCLUDE (had_both),
       CASE WHEN had_both THEN 'kept'
            WHEN customer_sk IS NOT NULL AND product_sk IS NOT NULL THEN 'completed'
            ELSE 'pending' END AS outcome
FROM filled
