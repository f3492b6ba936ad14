SELECT sale_id, coffee_enc,
       (ntile(5) OVER (PARTITION BY coffee_enc ORDER BY sale_id) - 1)::INTEGER AS fold
FROM $model_features
WHERE tree_row
