SELECT grouping(coffee_type, roast_type, size_kg)::INTEGER AS rolled_up,
       coffee_type, roast_type, size_kg,
       count(*) AS total_rows,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
       sum(profit)::DECIMAL(20, 2) AS total_profit,
       total_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE AS margin
FROM fact_sales JOIN dim_product USING (product_sk)
GROUP BY CUBE (coffee_type, roast_type, size_kg)
HAVING count(*) > 0
