WITH incoming AS (
    SELECT * FROM $build_dim_customer WHERE customer_id IS NOT NULL
), merged AS (
    SELECT * FROM dim_customer ANTI JOIN incoming USING (customer_id)
    UNION ALL
    SELECT s.customer_sk, i.* EXCLUDE (customer_sk)
    FROM dim_customer s JOIN incoming i ON s.customer_id = i.customer_id
    UNION ALL
    SELECT (SELECT coalesce(max(customer_sk), 0) FROM dim_customer)
               + row_number() OVER (ORDER BY customer_sk),
           * EXCLUDE (customer_sk)
    FROM incoming ANTI JOIN dim_customer USING (customer_id)
)
SELECT m.*,
       CASE WHEN s.customer_sk IS NULL THEN 'inserted'
            WHEN m IS DISTINCT FROM s THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN dim_customer s ON m.customer_sk = s.customer_sk
