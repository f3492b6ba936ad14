WITH incoming AS (
    SELECT * FROM $build_dim_product WHERE product_id IS NOT NULL
), merged AS (
    SELECT * FROM dim_product ANTI JOIN incoming USING (product_id)
    UNION ALL
    SELECT s.product_sk, i.* EXCLUDE (product_sk)
    FROM dim_product s JOIN incoming i ON s.product_id = i.product_id
    UNION ALL
    SELECT (SELECT coalesce(max(product_sk), 0) FROM dim_product)
               + row_number() OVER (ORDER BY product_sk),
           * EXCLUDE (product_sk)
    FROM incoming ANTI JOIN dim_product USING (product_id)
)
SELECT m.*, s.unit_price AS old_unit_price,
       CASE WHEN s.product_sk IS NULL THEN 'inserted'
            WHEN m IS DISTINCT FROM s THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN dim_product s ON m.product_sk = s.product_sk
