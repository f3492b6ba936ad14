-- The products of each order that holds two or more of them.
SELECT order_id, product_sk
FROM $joined_lines
WHERE order_id IS NOT NULL
GROUP BY order_id, product_sk
HAVING sum(quantity) > 0
QUALIFY count(*) OVER (PARTITION BY order_id) >= 2
