-- One row per raw record, with its cells, numbers and dates in maps by column name.
SELECT source_name, line_no, received_at,
       map(list(column_name), list(cell)) AS cells,
       map(list(column_name), list(as_number)) AS numbers,
       map(list(column_name), list(as_date)) AS dates
FROM $raw_cells
GROUP BY ALL
