-- The price-list entries that fit the dimension, with their unrounded numbers.
SELECT line_no, received_at,
       {'product_id': cells['product_id'],
        'coffee_type': cells['coffee_type'],
        'coffee_name': CASE cells['coffee_type']
            WHEN 'Ara' THEN 'Arabica' WHEN 'Rob' THEN 'Robusta'
            WHEN 'Lib' THEN 'Liberica' WHEN 'Exc' THEN 'Excelsa' END,
        'roast_type': cells['roast_type'],
        'roast_name': CASE cells['roast_type']
            WHEN 'L' THEN 'Light' WHEN 'M' THEN 'Medium' WHEN 'D' THEN 'Dark' END,
        'size_kg': TRY_CAST(round(numbers['size_kg'], 2) AS DECIMAL(4, 2)),
        'unit_price': TRY_CAST(round(numbers['unit_price'], 2) AS DECIMAL(10, 2)),
        'price_per_100g': TRY_CAST(round(numbers['price_per_100g'], 2) AS DECIMAL(10, 2)),
        'profit_per_unit': TRY_CAST(round(numbers['profit'], 2) AS DECIMAL(10, 2))} AS record,
       [numbers['size_kg'], numbers['unit_price'], numbers['price_per_100g'], numbers['profit']]
           AS unrounded
FROM $raw_records ANTI JOIN $rejected_rows USING (source_name, line_no)
WHERE source_name = 'products'
