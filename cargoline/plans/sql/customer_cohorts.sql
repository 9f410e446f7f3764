WITH lines AS (
    SELECT customer_id, order_date, net_sales, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM fact WHERE is_cancelled = 0 AND order_date IS NOT NULL
),
sizes AS (SELECT strftime(first_date, '%Y-%m') AS cohort, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
SELECT cohort, CAST(date_diff('month', first_date, order_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention, CAST(sum(net_sales) AS DOUBLE) AS net
FROM (SELECT *, strftime(first_date, '%Y-%m') AS cohort FROM lines) JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
