SELECT sale_id,
       list_position(['Rob', 'Exc', 'Lib', 'Ara'], coffee_type) - 1 AS coffee_enc,
       (dense_rank() OVER (ORDER BY roast_type NULLS LAST) - 1)::INTEGER AS roast_enc,
       (dense_rank() OVER (ORDER BY country NULLS LAST) - 1)::INTEGER AS country_enc,
       (dense_rank() OVER (ORDER BY coalesce(loyalty_card, 'No')) - 1)::INTEGER AS loyalty_enc,
       size_kg::DOUBLE AS size_kg,
       price_per_100g::DOUBLE AS price_per_100g,
       cal_month,
       unit_price::DOUBLE AS unit_price,
       quantity,
       sales_amount::DOUBLE AS sales_amount,
       coffee_enc + size_kg + price_per_100g + quantity + unit_price IS NOT NULL AS tree_row,
       coffee_enc + size_kg + price_per_100g + quantity + sales_amount IS NOT NULL AS regression_row
FROM $joined_lines
