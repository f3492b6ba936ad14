WITH items AS (SELECT order_id, unnest(basket) AS item FROM $order_baskets)
SELECT a.item AS type_a, b.item AS type_b, count(*) AS basket_count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY ALL
