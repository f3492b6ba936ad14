SELECT order_id, customer_id, loyalty_card, coffee_type, coffee_name, roast_type, size_kg,
       unit_price, price_per_100g, quantity, sales_amount, profit, profit_margin, country,
       cal_year, cal_month
FROM $joined_lines
