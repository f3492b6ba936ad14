SELECT customer_id,
       coalesce(sum(l.sales_amount), 0)::DECIMAL(20, 2) AS total_spent,
       count(order_id) AS total_orders,
       avg(l.sales_amount) AS avg_order,
       max(loyalty_enc) AS loyalty
FROM $joined_lines l JOIN $model_features USING (sale_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
