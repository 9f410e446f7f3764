SELECT
    CASE WHEN grouping(s.shipping_mode) = 1 THEN 'Total' ELSE s.shipping_mode END AS shipping_mode,
    count(DISTINCT CASE WHEN f.is_cancelled = 0 THEN f.order_id END) AS eligible,
    count(DISTINCT CASE WHEN f.is_cancelled = 0 AND f.is_late = 1 THEN f.order_id END) AS late,
    round(100.0 * late / nullif(eligible, 0), 2) AS late_pct
FROM fact AS f LEFT JOIN dim_shipping AS s USING (shipping_id)
GROUP BY ROLLUP (s.shipping_mode)
