WITH filled AS (
    SELECT 'fact_sales' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM fact_sales
    WHERE (length(order_id) > 20) IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_date
    WHERE (length(month_name) > 20 OR length(weekday_name) > 20) IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_location
    WHERE (length(country) > 50 OR length(region_name) > 50 OR length(continent) > 50) IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_customer
    WHERE (length(customer_id) > 20 OR length(customer_name) > 100 OR length(email) > 150
        OR length(phone_number) > 30 OR length(address_line1) > 150 OR length(city) > 100
        OR length(country) > 50 OR length(postcode) > 20 OR length(loyalty_card) > 10) IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_product
    WHERE (length(product_id) > 20 OR length(coffee_type) > 10 OR length(coffee_name) > 50
        OR length(roast_type) > 10 OR length(roast_name) > 20) IS NOT TRUE
)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type,
       total_rows, filled_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_rows))
      INTO NAME column_name VALUE filled_rows)
JOIN information_schema.columns USING (table_name, column_name)
