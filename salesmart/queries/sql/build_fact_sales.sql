SELECT row_number() OVER (ORDER BY line_no) AS sale_id, order_id, date_id, customer_sk, product_sk,
       list_position(['United States', 'Ireland', 'United Kingdom'], l.country)::BIGINT
           AS location_id,
       quantity, l.unit_price, sales_amount, profit, profit_margin
FROM $conform_order_lines l
LEFT JOIN $build_dim_customer USING (customer_id)
LEFT JOIN $build_dim_product USING (product_id)
