SELECT p.category, count(*) AS lines, CAST(sum(f.net_sales) AS DOUBLE) AS net,
       CAST(sum(f.profit) AS DOUBLE) AS profit,
       round(CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.net_sales) AS DOUBLE), 0), 4) AS margin,
       count(DISTINCT f.order_id) AS orders,
       count(DISTINCT CASE WHEN f.is_late = 1 THEN f.order_id END) AS late_orders,
       round(100.0 * late_orders / nullif(orders, 0), 2) AS late_pct
FROM fact AS f LEFT JOIN dim_product AS p USING (product_id)
WHERE f.is_cancelled = 0
GROUP BY p.category
