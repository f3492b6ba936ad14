SELECT line_no, order_id, date_id,
       (SELECT min(customer_sk) FROM dim_customer c WHERE c.customer_id = l.customer_id)
           AS customer_sk,
       (SELECT min(product_sk) FROM dim_product p WHERE p.product_id = l.product_id) AS product_sk,
       (SELECT min(location_id) FROM dim_location g WHERE g.country = l.country) AS location_id,
       quantity, unit_price, sales_amount, profit, profit_margin
FROM $conform_order_lines l
