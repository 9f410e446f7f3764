SELECT
    count(DISTINCT order_id) AS orders,
    count(DISTINCT CASE WHEN is_cancelled = 0 THEN order_id END) AS eligible,
    count(DISTINCT CASE WHEN is_cancelled = 0 AND is_late = 1 THEN order_id END) AS late,
    eligible - late AS on_time,
    round(100.0 * late / nullif(eligible, 0), 2) AS late_pct
FROM fact
