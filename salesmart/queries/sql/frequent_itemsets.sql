SELECT itemset, len(itemset)::INTEGER AS itemset_size, basket_count,
       basket_count / total_baskets AS support
FROM $market_itemsets
WHERE market_year = 0
