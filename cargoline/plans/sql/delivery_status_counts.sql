SELECT delivery_status AS value, count(*) AS n FROM order_export
WHERE delivery_status IS NOT NULL GROUP BY 1
