WITH months AS (
    SELECT date_trunc('month', order_date) AS month, count(DISTINCT order_id) AS o, count(*) / o AS l,
           CAST(sum(net_sales) AS DOUBLE) AS net, net / count(*) AS v
    FROM fact WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT strftime(b.month, '%Y-%m') AS year_month, b.net, a.net AS prev_net, (b.o - a.o) * a.l * a.v AS orders_effect,
       b.o * (b.l - a.l) * a.v AS lines_effect, b.o * b.l * (b.v - a.v) AS value_effect
FROM months AS b JOIN months AS a ON a.month = b.month - INTERVAL 1 YEAR
