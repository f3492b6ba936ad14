WITH compared AS (
    SELECT sale_id, count(f.sale_id) AS source_rows, count(r.sale_id) AS replica_rows,
           concat_ws(',',
               if(bool_or(f.order_id IS DISTINCT FROM r.order_id), 'order_id', NULL),
               if(bool_or(f.date_id IS DISTINCT FROM r.date_id), 'date_id', NULL),
               if(bool_or(f.customer_sk IS DISTINCT FROM r.customer_sk), 'customer_sk', NULL),
               if(bool_or(f.product_sk IS DISTINCT FROM r.product_sk), 'product_sk', NULL),
               if(bool_or(f.location_id IS DISTINCT FROM r.location_id), 'location_id', NULL),
               if(bool_or(f.quantity IS DISTINCT FROM r.quantity), 'quantity', NULL),
               if(bool_or(f.unit_price IS DISTINCT FROM r.unit_price), 'unit_price', NULL),
               if(bool_or(f.sales_amount IS DISTINCT FROM r.sales_amount), 'sales_amount', NULL),
               if(bool_or(f.profit IS DISTINCT FROM r.profit), 'profit', NULL),
               if(bool_or(f.profit_margin IS DISTINCT FROM r.profit_margin), 'profit_margin', NULL)
           ) AS differing
    FROM fact_sales f FULL JOIN replica_sales r USING (sale_id)
    GROUP BY 1
)
SELECT sale_id,
       CASE WHEN replica_rows = 0 THEN 'absent'
            WHEN source_rows = 0 THEN 'extra'
            WHEN differing <> '' THEN 'changed'
            WHEN replica_rows > 1 THEN 'repeated' END AS finding,
       replica_rows,
       CASE WHEN finding = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE finding IS NOT NULL
