WITH lines AS (
    SELECT f.order_id, f.order_date, f.actual_days, f.is_late, g.market, s.shipping_mode
    FROM fact AS f LEFT JOIN dim_geography AS g USING (geography_id) LEFT JOIN dim_shipping AS s USING (shipping_id)
    WHERE f.is_cancelled = 0
),
matched AS (
    SELECT l.*, p.promised_days
    FROM lines AS l LEFT JOIN shipping_promises AS p
      ON p.market = l.market AND p.shipping_mode = l.shipping_mode AND p.valid_from <= l.order_date
     AND (p.valid_to IS NULL OR l.order_date <= p.valid_to)
)
SELECT market, shipping_mode, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN promised_days IS NULL OR actual_days IS NULL THEN order_id END) AS no_promise_orders,
       count(DISTINCT CASE WHEN is_late = 1 THEN order_id END) AS late_vs_schedule,
       count(DISTINCT CASE WHEN actual_days > promised_days THEN order_id END) AS late_vs_promise,
       round(100.0 * late_vs_promise / nullif(orders, 0), 2) AS late_vs_promise_pct
FROM matched GROUP BY 1, 2
