SELECT country, market_year AS cal_year, rank_no, antecedent, consequent,
       total_baskets AS multi_item_orders, support, confidence, lift
FROM $market_rules
WHERE market_year <> 0 AND rank_no <= 6
