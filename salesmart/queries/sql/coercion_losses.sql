WITH cells AS (
    SELECT * FROM $raw_cells WHERE source_name = 'orders'
), worst AS (
    SELECT column_name, cell AS top_unreadable, count(*) AS lines
    FROM cells WHERE cell IS NOT NULL AND as_number IS NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY lines DESC, cell) = 1
)
SELECT column_name,
       count(line_no) - count(cell) AS missing_cells,
       count(as_number) AS parsed_cells,
       count(cell) - count(as_number) AS unreadable_cells,
       top_unreadable,
       coalesce(lines, 0) AS top_count
FROM unnest(['quantity', 'size_kg', 'unit_price', 'sales_amount', 'profit', 'profit_margin'])
    AS numeric_columns(column_name)
LEFT JOIN cells USING (column_name)
LEFT JOIN worst USING (column_name)
GROUP BY ALL
