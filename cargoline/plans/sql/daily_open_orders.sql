WITH open AS (
    SELECT d.date, f.* FROM dim_date AS d
    LEFT JOIN (SELECT * FROM fact WHERE is_cancelled = 0) AS f ON f.order_date <= d.date AND (f.ship_date IS NULL OR f.ship_date > d.date)
)
SELECT date,
       count(DISTINCT order_id) AS open_orders,
       count(DISTINCT CASE WHEN date >= order_date + CAST(scheduled_days AS INTEGER) THEN order_id END) AS overdue_orders,
       count(DISTINCT CASE WHEN ship_date IS NULL THEN order_id END) AS undated_orders,
       coalesce(sum(net_sales), 0) AS open_net
FROM open GROUP BY date
