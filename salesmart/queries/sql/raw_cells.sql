-- Every cell of the three extracts, once per record: as delivered, and null where it is missing.
WITH cells AS (
    SELECT 'orders' AS source_name, * FROM (SELECT DISTINCT * FROM raw_orders)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL
    SELECT 'customers', * FROM (SELECT DISTINCT * FROM raw_customers)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL
    SELECT 'products', * FROM (SELECT DISTINCT * FROM raw_products)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
), trimmed AS (
    SELECT *,
           CASE WHEN delivered NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN delivered END AS cell,
           trim(CASE source_name || '.' || column_name
                    WHEN 'orders.profit' THEN replace(delivered, ',', '')
                    WHEN 'orders.profit_margin' THEN replace(delivered, '%', '')
                    ELSE delivered
                END, ' ' || chr(9) || chr(10) || chr(13)) AS bare
    FROM cells
)
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(bare AS DECIMAL(30, 12)) END AS as_number,
       CASE WHEN regexp_matches(bare, '^0000|/0000') THEN NULL
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN TRY_CAST(bare[:10] AS DATE)
            WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(bare, '%m/%d/%Y')::DATE
       END AS as_date
FROM trimmed
