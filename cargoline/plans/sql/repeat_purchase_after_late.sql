WITH orders AS (
    SELECT customer_id, order_id, min(order_date) AS d,
           max(CASE WHEN is_cancelled = 0 THEN 1 ELSE 0 END) AS elig,
           max(CASE WHEN is_cancelled = 0 AND is_late = 1 THEN 1 ELSE 0 END) AS late
    FROM fact GROUP BY 1, 2
),
firsts AS (
    SELECT customer_id, d AS first_date, late AS first_order_late
    FROM orders WHERE elig = 1 AND d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d, order_id) = 1
),
repeaters AS (
    SELECT DISTINCT f.customer_id
    FROM firsts AS f JOIN orders AS o
      ON o.customer_id = f.customer_id AND o.d > f.first_date AND o.d <= f.first_date + INTERVAL 90 DAY
)
SELECT CAST(g.first_order_late AS INTEGER) AS first_order_late, count(f.customer_id) AS customers,
       count(r.customer_id) AS repeat_customers,
       round(100.0 * count(r.customer_id) / nullif(count(f.customer_id), 0), 2) AS repeat_pct
FROM (VALUES (0), (1)) AS g(first_order_late)
LEFT JOIN firsts AS f ON f.first_order_late = g.first_order_late
LEFT JOIN repeaters AS r ON r.customer_id = f.customer_id
GROUP BY 1
