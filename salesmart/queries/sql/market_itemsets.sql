-- The frequent sets of coffee types of each country and year, and under ('all', 0) of all lines.
WITH RECURSIVE held AS (
    SELECT coalesce(ship_country, 'all') AS country, coalesce(cal_year, 0) AS market_year,
           order_id, coffee_type AS item
    FROM $joined_lines
    WHERE order_id IS NOT NULL AND coffee_type IS NOT NULL
    GROUP BY GROUPING SETS ((), (ship_country, cal_year)), order_id, coffee_type
    HAVING sum(quantity) > 0
), baskets AS (
    SELECT country, market_year, list(item) AS basket,
           count(*) OVER (PARTITION BY country, market_year) AS total_baskets
    FROM held
    GROUP BY country, market_year, order_id
    HAVING count(*) >= 2
), subsets AS (
    SELECT *, []::VARCHAR[] AS itemset FROM baskets WHERE total_baskets >= 5
    UNION ALL
    SELECT subsets.* REPLACE (list_append(itemset, item) AS itemset)
    FROM subsets, unnest(basket) AS items(item)
    WHERE len(itemset) = 0 OR item > itemset[-1]
)
SELECT country, market_year, total_baskets, itemset, count(*) AS basket_count
FROM subsets
WHERE len(itemset) > 0
GROUP BY ALL
HAVING 100 * count(*) >= 8 * total_baskets
