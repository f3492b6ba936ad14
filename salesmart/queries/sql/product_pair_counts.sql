WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_sk) AS baskets FROM $basket_products)
SELECT a.product_sk AS product_a, b.product_sk AS product_b, count(*) AS basket_count,
       a.baskets AS baskets_a, b.baskets AS baskets_b
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_sk < b.product_sk
GROUP BY ALL
