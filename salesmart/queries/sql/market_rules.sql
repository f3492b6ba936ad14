-- The rules among market_itemsets, ranked within their market.
WITH rules AS (
    SELECT country, market_year,
           array_to_string(a.itemset, ', ') AS antecedent,
           array_to_string(c.itemset, ', ') AS consequent,
           total_baskets, whole.basket_count,
           whole.basket_count / total_baskets AS support,
           whole.basket_count / a.basket_count AS confidence,
           whole.basket_count * total_baskets / (a.basket_count * c.basket_count) AS lift
    FROM $market_itemsets whole
    JOIN $market_itemsets a USING (country, market_year, total_baskets)
    JOIN $market_itemsets c USING (country, market_year, total_baskets)
    WHERE list_sort(a.itemset || c.itemset) = whole.itemset
      AND 10 * whole.basket_count * total_baskets >= 9 * a.basket_count * c.basket_count
)
SELECT *, (row_number() OVER strongest_first)::INTEGER AS rank_no
FROM rules
WINDOW strongest_first AS
    (PARTITION BY country, market_year ORDER BY lift DESC, antecedent, consequent)
