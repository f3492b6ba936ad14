SELECT antecedent, consequent, basket_count, support, confidence, lift
FROM $market_rules
WHERE market_year = 0
