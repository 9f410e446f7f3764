SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       round(count(*) / count(DISTINCT order_id), 4) AS ratio
FROM fact WHERE order_date IS NOT NULL GROUP BY 1
