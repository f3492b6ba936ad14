WITH limits(source_name, place, column_name, longest, too_large) AS (VALUES
    ('orders', 0, 'order_date', NULL, NULL),
    ('orders', 1, 'order_id', 20, NULL),
    ('orders', 2, 'quantity', NULL, NULL),
    ('orders', 3, 'unit_price', NULL, 100000000),
    ('orders', 4, 'sales_amount', NULL, 100000000),
    ('orders', 5, 'profit', NULL, 100000000),
    ('orders', 6, 'profit_margin', NULL, 100000000),
    ('customers', 1, 'customer_id', 20, NULL),
    ('customers', 2, 'customer_name', 100, NULL),
    ('customers', 3, 'email', 150, NULL),
    ('customers', 4, 'phone_number', 30, NULL),
    ('customers', 5, 'address_line1', 150, NULL),
    ('customers', 6, 'city', 100, NULL),
    ('customers', 7, 'country', 50, NULL),
    ('customers', 8, 'postcode', 20, NULL),
    ('customers', 9, 'loyalty_card', 10, NULL),
    ('products', 1, 'product_id', 20, NULL),
    ('products', 2, 'coffee_type', 10, NULL),
    ('products', 3, 'roast_type', 10, NULL),
    ('products', 4, 'size_kg', NULL, 100),
    ('products', 5, 'unit_price', NULL, 100000000),
    ('products', 6, 'price_per_100g', NULL, 100000000),
    ('products', 7, 'profit', NULL, 100000000)
)
SELECT source_name, line_no, column_name,
       CASE WHEN column_name = 'order_date' AND as_date IS NULL THEN 'bad_date'
            WHEN column_name = 'size_kg' AND cell IS NOT NULL AND as_number IS NULL
            THEN 'not_a_number'
            WHEN length(cell) > longest THEN 'too_long'
            WHEN abs(round(as_number, 2)) >= too_large
              OR column_name = 'profit_margin' AND round(as_number, 4) <= -1000000
              OR column_name = 'quantity'
                 AND round(as_number) NOT BETWEEN -2147483648 AND 2147483647
            THEN 'out_of_range'
       END AS reason,
       delivered AS raw_value
FROM $raw_cells JOIN limits USING (source_name, column_name)
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_name, line_no ORDER BY place) = 1
