SELECT d.segment,
       count(DISTINCT f.order_id) AS orders,
       count(DISTINCT CASE WHEN f.is_cancelled = 0 THEN f.order_id END) AS eligible,
       count(DISTINCT CASE WHEN f.is_cancelled = 0 AND f.is_late = 1 THEN f.order_id END) AS late,
       eligible - late AS on_time,
       round(100.0 * late / nullif(eligible, 0), 2) AS late_pct
FROM fact AS f LEFT JOIN dim_customer AS d USING (customer_id)
GROUP BY d.segment
