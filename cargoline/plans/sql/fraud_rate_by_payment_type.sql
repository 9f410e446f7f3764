SELECT f.payment_type, g.market, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT CASE WHEN f.is_fraud = 1 THEN f.order_id END) AS fraud_orders,
       round(100.0 * fraud_orders / nullif(orders, 0), 2) AS fraud_pct,
       CAST(coalesce(sum(CASE WHEN f.is_fraud = 1 THEN f.net_sales END), 0) AS DOUBLE) AS fraud_net
FROM fact AS f LEFT JOIN dim_geography AS g USING (geography_id)
GROUP BY f.payment_type, g.market
