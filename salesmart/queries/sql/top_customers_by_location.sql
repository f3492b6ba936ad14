WITH spending AS (
    SELECT cal_year, l.country, customer_sk, customer_id, customer_name, count(*) AS line_count,
           sum(sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM fact_sales
    JOIN dim_date USING (date_id)
    JOIN dim_location l USING (location_id)
    JOIN dim_customer USING (customer_sk)
    WHERE sales_amount IS NOT NULL
    GROUP BY ALL
)
SELECT cal_year, country,
       (row_number() OVER (market ORDER BY total_sales DESC, customer_sk))::INTEGER AS rank_no,
       customer_sk, customer_id, customer_name, line_count, total_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER market, 0)::DOUBLE AS sales_share
FROM spending
WINDOW market AS (PARTITION BY cal_year, country)
QUALIFY rank_no <= 10
