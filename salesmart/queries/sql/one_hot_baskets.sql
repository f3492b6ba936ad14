SELECT order_id, has_ara, has_exc, has_lib, has_rob
FROM $basket_matrix JOIN $order_baskets USING (order_id)
WHERE is_multi_item
