SELECT order_id,
       coalesce(sum(quantity) FILTER (coffee_type = 'Ara'), 0)::BIGINT AS qty_ara,
       coalesce(sum(quantity) FILTER (coffee_type = 'Exc'), 0)::BIGINT AS qty_exc,
       coalesce(sum(quantity) FILTER (coffee_type = 'Lib'), 0)::BIGINT AS qty_lib,
       coalesce(sum(quantity) FILTER (coffee_type = 'Rob'), 0)::BIGINT AS qty_rob,
       qty_ara > 0 AS has_ara, qty_exc > 0 AS has_exc,
       qty_lib > 0 AS has_lib, qty_rob > 0 AS has_rob
FROM $joined_lines
WHERE order_id IS NOT NULL AND coffee_type IS NOT NULL
GROUP BY order_id
