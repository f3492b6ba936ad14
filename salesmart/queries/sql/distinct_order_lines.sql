WITH lines AS (
    SELECT line_no, cells, list_sort(map_entries(cells)) AS content
    FROM $raw_records JOIN raw_orders USING (line_no)
    WHERE source_name = 'orders'
)
SELECT min(line_no) AS first_line_no,
       min(cells['order_id']) AS order_id,
       min(cells['customer_id']) AS customer_id,
       min(cells['product_id']) AS product_id,
       count(DISTINCT line_no) AS line_count,
       count(*) AS delivery_count
FROM lines
GROUP BY content
