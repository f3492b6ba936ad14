SELECT DISTINCT
       strftime(order_date, '%Y%m%d')::BIGINT AS date_id,
       order_date AS full_date,
       day(order_date)::INTEGER AS cal_day,
       month(order_date)::INTEGER AS cal_month,
       monthname(order_date) AS month_name,
       quarter(order_date)::INTEGER AS cal_quarter,
       year(order_date)::INTEGER AS cal_year,
       dayname(order_date) AS weekday_name,
       isodow(order_date) >= 6 AS is_weekend
FROM $exact_orders
WHERE order_date IS NOT NULL
