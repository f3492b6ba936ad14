WITH arrivals AS (
    SELECT customer_id, min(received_at) AS arrived_at FROM raw_customers GROUP BY ALL
)
SELECT line_no, customer_id,
       CASE WHEN arrived_at <= received_at THEN 'known'
            WHEN epoch_us(arrived_at) - epoch_us(received_at) <= 2592000000000 THEN 'waited'
            ELSE 'unmatched' END AS outcome,
       CASE WHEN outcome <> 'unmatched' THEN arrived_at AT TIME ZONE 'UTC' END
           AS customer_received_at
FROM $exact_orders ANTI JOIN dim_customer USING (customer_id) LEFT JOIN arrivals USING (customer_id)
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
