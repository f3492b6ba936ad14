WITH lines AS (
    SELECT cal_year, cal_month, sales_amount, true AS is_stored
    FROM fact_sales JOIN dim_date USING (date_id)
    UNION ALL
    SELECT year(order_date)::INTEGER, month(order_date)::INTEGER, sales_amount, false
    FROM $conform_order_lines
)
SELECT cal_year, cal_month,
       count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS added_rows,
       (sum(sales_amount) FILTER (is_stored))::DECIMAL(20, 2) AS stored_sales,
       sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
       CASE WHEN stored_rows = 0 THEN 'inserted'
            WHEN added_rows > 0 THEN 'restated'
            ELSE 'unchanged' END AS outcome
FROM lines
GROUP BY cal_year, cal_month
