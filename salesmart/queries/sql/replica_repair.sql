SELECT sale_id, f.* EXCLUDE (sale_id),
       CASE WHEN finding IS NULL THEN 'kept'
            WHEN finding = 'absent' THEN 'inserted'
            WHEN finding = 'extra' THEN 'deleted'
            ELSE 'replaced' END AS outcome
FROM fact_sales f FULL JOIN $replica_diff USING (sale_id)
