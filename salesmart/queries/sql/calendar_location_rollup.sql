SELECT CASE grouping(cal_year, cal_quarter, cal_month)
           WHEN 2 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
       END AS time_level,
       coalesce(printf('%d-%02d', cal_year, cal_month), cal_year || '-Q' || cal_quarter,
                cal_year::VARCHAR, 'all') AS period_name,
       CASE grouping(continent, region_name, country)
           WHEN 6 THEN 'country' WHEN 5 THEN 'region' WHEN 3 THEN 'continent' ELSE 'all'
       END AS place_level,
       coalesce(country, region_name, continent, 'all') AS place_name,
       count(*) AS total_rows,
       count(DISTINCT customer_sk) AS customers,
       sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
       sum(profit)::DECIMAL(20, 2) AS total_profit
FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_location USING (location_id)
GROUP BY GROUPING SETS ((), (cal_year), (cal_year, cal_quarter), (cal_year, cal_month)),
         GROUPING SETS ((), (continent), (region_name), (country))
HAVING count(*) > 0
