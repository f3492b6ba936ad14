WITH lines AS (
    SELECT l.order_date, l.sales_amount,
           (received_at AT TIME ZONE 'UTC')::DATE - l.order_date > 7 AS is_late
    FROM $conform_order_lines l JOIN $exact_orders USING (line_no)
)
SELECT order_date,
       count(*) FILTER (NOT is_late) AS timely_lines,
       coalesce(sum(sales_amount) FILTER (NOT is_late), 0)::DECIMAL(20, 2) AS timely_sales,
       count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(sales_amount) FILTER (is_late), 0)::DECIMAL(20, 2) AS late_sales
FROM lines
GROUP BY ALL
