SELECT g.market, strftime(f.order_date, '%Y-%m') AS year_month,
       count(DISTINCT CASE WHEN f.is_cancelled = 0 THEN f.order_id END) AS eligible,
       count(DISTINCT CASE WHEN f.is_cancelled = 0 AND f.is_late = 1 THEN f.order_id END) AS late,
       round(100.0 * late / nullif(eligible, 0), 2) AS late_pct
FROM fact AS f LEFT JOIN dim_geography AS g USING (geography_id)
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
