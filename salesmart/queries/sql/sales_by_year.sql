SELECT cal_year, count(*) AS total_rows, sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY ALL
