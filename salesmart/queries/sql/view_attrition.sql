SELECT d.cal_year, count(*) AS total_rows,
       count(*) - count(c.customer_sk) AS no_customer,
       count(*) - count(p.product_sk) AS no_product,
       count(*) - count(l.location_id) AS no_location,
       count(j.sale_id) AS joined_rows,
       coalesce(sum(j.sales_amount), 0)::DECIMAL(20, 2) AS joined_sales,
       (coalesce(sum(f.sales_amount), 0) - joined_sales)::DECIMAL(20, 2) AS dropped_sales
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.date_id
LEFT JOIN dim_customer c ON f.customer_sk = c.customer_sk
LEFT JOIN dim_product p ON f.product_sk = p.product_sk
LEFT JOIN dim_location l ON f.location_id = l.location_id
LEFT JOIN $joined_lines j ON f.sale_id = j.sale_id
GROUP BY d.cal_year
