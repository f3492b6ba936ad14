-- The facts that match all four dimensions.
SELECT fact_sales.*, customer_id, loyalty_card, dim_customer.country,
       dim_location.country AS ship_country,
       coffee_type, coffee_name, roast_type, size_kg, price_per_100g, cal_year, cal_month
FROM fact_sales
JOIN dim_date USING (date_id)
JOIN dim_location USING (location_id)
JOIN dim_customer USING (customer_sk)
JOIN dim_product USING (product_sk)
