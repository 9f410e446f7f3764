SELECT s.shipping_mode, g.region,
       count(DISTINCT CASE WHEN f.is_cancelled = 0 THEN f.order_id END) AS eligible,
       count(DISTINCT CASE WHEN f.is_cancelled = 0 AND f.is_late = 1 THEN f.order_id END) AS late,
       round(100.0 * late / nullif(eligible, 0), 2) AS late_pct,
       round(avg(CASE WHEN f.is_cancelled = 0 THEN f.delay_days END), 2) AS avg_delay_days
FROM fact AS f LEFT JOIN dim_shipping AS s USING (shipping_id) LEFT JOIN dim_geography AS g USING (geography_id)
GROUP BY 1, 2
