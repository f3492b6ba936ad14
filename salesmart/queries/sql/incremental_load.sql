SELECT * FROM fact_sales
UNION ALL
SELECT (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (ORDER BY line_no),
       order_id, date_id,
       (SELECT min(customer_sk) FROM $upsert_dim_customer c WHERE c.customer_id = l.customer_id),
       (SELECT min(product_sk) FROM $upsert_dim_product p WHERE p.product_id = l.product_id),
       (SELECT min(location_id) FROM dim_location g WHERE g.country = l.country),
       quantity, unit_price, sales_amount, profit, profit_margin
FROM $conform_order_lines l
