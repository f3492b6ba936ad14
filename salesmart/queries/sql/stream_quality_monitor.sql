WITH faults AS (
    SELECT (o.received_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
           o.order_date IS NULL AS bad_date,
           o.sales_amount IS NULL AS bad_amount,
           o.order_id || o.customer_id || o.product_id IS NULL AS missing_id,
           (o.country IN ('United States', 'Ireland', 'United Kingdom')) IS NOT TRUE AS unlisted
    FROM raw_orders JOIN $exact_orders o USING (line_no)
)
SELECT arrival_day, count(*) AS total_rows,
       count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (missing_id) AS missing_ids,
       count(*) FILTER (unlisted) AS unlisted_countries,
       count(*) FILTER (NOT (bad_date OR bad_amount OR missing_id OR unlisted)) AS sound_rows
FROM faults
GROUP BY ALL
