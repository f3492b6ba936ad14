WITH held AS (
    SELECT customer_sk, product_sk FROM $joined_lines GROUP BY ALL HAVING sum(quantity) > 0
), offered AS (
    SELECT customer_sk, consequent[1] AS product_sk, antecedent[1] AS because_of, confidence
    FROM held JOIN $product_rules ON antecedent = [held.product_sk] AND len(consequent) = 1
    QUALIFY row_number() OVER
        (PARTITION BY customer_sk, consequent ORDER BY confidence DESC, antecedent) = 1
)
SELECT customer_sk,
       (row_number() OVER (PARTITION BY customer_sk ORDER BY confidence DESC, product_sk))::INTEGER
           AS rank_no,
       product_sk, because_of, confidence
FROM offered ANTI JOIN held USING (customer_sk, product_sk)
QUALIFY rank_no <= 3
