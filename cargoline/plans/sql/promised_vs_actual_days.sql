SELECT s.shipping_mode, f.scheduled_days, f.actual_days, count(DISTINCT f.order_id) AS orders,
       CASE WHEN f.actual_days > f.scheduled_days THEN 1 ELSE 0 END AS is_late
FROM fact AS f LEFT JOIN dim_shipping AS s USING (shipping_id)
WHERE f.is_cancelled = 0
GROUP BY s.shipping_mode, f.scheduled_days, f.actual_days
