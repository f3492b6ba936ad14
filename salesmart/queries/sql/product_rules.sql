WITH RECURSIVE total AS (
    SELECT count(DISTINCT order_id) AS n FROM $basket_products
), found AS (
    SELECT DISTINCT order_id, []::BIGINT[] AS itemset FROM $basket_products
    UNION ALL
    SELECT order_id, list_append(itemset, product_sk) AS larger
    FROM found JOIN $basket_products USING (order_id)
    WHERE len(itemset) = 0 OR (len(itemset) < 4 AND product_sk > itemset[-1])
    QUALIFY 1000 * count(*) OVER (PARTITION BY larger) >= greatest(5000, (SELECT n FROM total))
), itemsets AS (
    SELECT itemset, count(*) AS baskets, (SELECT n FROM total) AS n
    FROM found WHERE len(itemset) > 0 GROUP BY itemset
), cuts AS (
    SELECT baskets, n,
           [item FOR item, place IN itemset IF (mask >> (place - 1)) & 1 = 1] AS antecedent,
           [item FOR item, place IN itemset IF (mask >> (place - 1)) & 1 = 0] AS consequent
    FROM itemsets, range(1, (1 << len(itemset)) - 1) AS masks(mask)
)
SELECT antecedent, consequent, cuts.baskets AS basket_count,
       cuts.baskets / cuts.n AS support,
       cuts.baskets / a.baskets AS confidence,
       cuts.baskets * cuts.n / (a.baskets * c.baskets) AS lift
FROM cuts JOIN itemsets a ON a.itemset = antecedent JOIN itemsets c ON c.itemset = consequent
WHERE 10 * cuts.baskets * cuts.n >= 9 * a.baskets * c.baskets
