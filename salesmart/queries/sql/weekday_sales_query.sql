SELECT cal_year, weekday_name, is_weekend,
       count(DISTINCT date_id) AS trading_days,
       count(*) AS total_rows,
       count(DISTINCT order_id) AS order_count,
       sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
       total_sales::DOUBLE / trading_days AS sales_per_day
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY cal_year, weekday_name, is_weekend
