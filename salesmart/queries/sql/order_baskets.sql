WITH net AS (
    SELECT order_id, coffee_type, sum(quantity) AS quantity
    FROM $joined_lines
    WHERE order_id IS NOT NULL AND coffee_type IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
       coalesce(list(coffee_type ORDER BY coffee_type) FILTER (quantity > 0), []) AS basket,
       len(basket)::INTEGER AS basket_size,
       basket_size >= 2 AS is_multi_item
FROM net
GROUP BY order_id
