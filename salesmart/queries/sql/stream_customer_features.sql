SELECT * EXCLUDE (loyalty),
       CASE WHEN total_spent > 100 THEN 'High-Value'
            WHEN total_orders > 2 THEN 'Frequent'
            ELSE 'Casual' END AS label
FROM $customer_features
