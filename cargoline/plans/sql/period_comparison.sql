WITH monthly AS (
    SELECT m.year_month,
           coalesce(CAST(sum(f.net_sales) AS DOUBLE), 0.0) AS net_sales,
           coalesce(CAST(sum(f.profit) AS DOUBLE), 0.0) AS profit
    FROM (SELECT DISTINCT year_month FROM dim_date) AS m
    LEFT JOIN fact AS f ON strftime(f.order_date, '%Y-%m') = m.year_month
    GROUP BY m.year_month
),
lagged AS (
    SELECT year_month, net_sales, profit,
           lag(net_sales, 1) OVER (ORDER BY year_month) AS prev_net,
           lag(profit, 1) OVER (ORDER BY year_month) AS prev_profit,
           lag(net_sales, 12) OVER (ORDER BY year_month) AS yoy_net,
           lag(profit, 12) OVER (ORDER BY year_month) AS yoy_profit
    FROM monthly
)
SELECT *, round(100.0 * (net_sales - prev_net) / nullif(prev_net, 0), 2) AS mom_pct,
          round(100.0 * (net_sales - yoy_net) / nullif(yoy_net, 0), 2) AS yoy_pct
FROM lagged
