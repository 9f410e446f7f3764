WITH monthly AS (
    SELECT strftime(order_date, '%Y-%m') AS ym, CAST(sum(net_sales) AS DOUBLE) AS net
    FROM fact WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT CAST(substr(ym, 6, 2) AS INTEGER) AS month,
       CAST((CAST(substr(ym, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS quarter,
       count(*) AS n_months, avg(net) AS avg_net_sales,
       round(100.0 * avg(net) / (SELECT avg(net) FROM monthly), 2) AS season_index
FROM monthly GROUP BY 1, 2
