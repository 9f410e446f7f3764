SELECT 'order_id' AS column_name, count(DISTINCT order_id) AS n_distinct FROM order_export
UNION ALL SELECT 'customer_id', count(DISTINCT customer_id) FROM order_export
UNION ALL SELECT 'customer_city', count(DISTINCT customer_city) FROM order_export
UNION ALL SELECT 'order_city', count(DISTINCT order_city) FROM order_export
