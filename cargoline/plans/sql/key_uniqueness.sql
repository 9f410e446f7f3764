SELECT 'order_item_id' AS column_name, count(*) AS n_rows,
       count(DISTINCT order_item_id) + max(CASE WHEN order_item_id IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       n_rows = n_distinct AS is_unique
FROM order_export
