WITH rules AS (
    SELECT * FROM $market_rules WHERE market_year = 0 AND rank_no <= 6
), pairs AS (
    SELECT type_a || ' + ' || type_b AS pair, basket_count,
           (row_number() OVER (ORDER BY basket_count DESC, pair))::INTEGER AS rank_no
    FROM $type_pair_counts
)
SELECT 'rule' AS kind, rank_no, antecedent AS subject, consequent, NULL::BIGINT AS total,
       round_even(support::DECIMAL(18, 12), 3)::DOUBLE AS support,
       round_even(confidence::DECIMAL(18, 12), 3)::DOUBLE AS confidence,
       round_even(lift::DECIMAL(18, 12), 3)::DOUBLE AS lift
FROM rules
UNION ALL
SELECT 'pair', rank_no, pair, NULL, basket_count, NULL, NULL, NULL FROM pairs WHERE rank_no <= 6
UNION ALL
SELECT 'count', 1, 'total_orders', NULL, count(*), NULL, NULL, NULL FROM $order_baskets
UNION ALL
SELECT 'count', 2, 'multi_item_orders', NULL, count(*), NULL, NULL, NULL
FROM $order_baskets WHERE is_multi_item
UNION ALL
SELECT 'count', 3, 'rules_found', NULL, count(*), NULL, NULL, NULL FROM rules
