WITH lines AS (
    SELECT order_id, is_late, shipping_mode, market, region, country, payment_type, segment, category, department,
           month(order_date) AS order_month, dayofweek(order_date) AS order_weekday
    FROM fact LEFT JOIN dim_shipping USING (shipping_id) LEFT JOIN dim_geography USING (geography_id)
    LEFT JOIN (SELECT customer_id, segment FROM dim_customer) USING (customer_id)
    LEFT JOIN dim_product USING (product_id)
    WHERE is_cancelled = 0
),
orders AS (SELECT order_id, max(is_late) AS late FROM lines GROUP BY 1),
pairs AS (
    SELECT DISTINCT order_id, unnest([
        {'factor': 'shipping_mode', 'value': shipping_mode}, {'factor': 'market', 'value': market},
        {'factor': 'region', 'value': region}, {'factor': 'country', 'value': country},
        {'factor': 'payment_type', 'value': payment_type}, {'factor': 'segment', 'value': segment},
        {'factor': 'category', 'value': category}, {'factor': 'department', 'value': department},
        {'factor': 'order_month', 'value': CAST(order_month AS VARCHAR)},
        {'factor': 'order_weekday', 'value': CAST(order_weekday AS VARCHAR)}]) AS f
    FROM lines
),
observed AS (
    SELECT f.factor AS factor, f.value AS value, late, count(*) AS o
    FROM pairs JOIN orders USING (order_id) GROUP BY ALL
),
cells AS (
    SELECT v.factor, v.value, r.late, coalesce(o.o, 0) AS o, v.n * r.n / v.total AS e, v.total
    FROM (SELECT factor, value, sum(o) AS n, sum(sum(o)) OVER (PARTITION BY factor) AS total FROM observed GROUP BY 1, 2) AS v
    JOIN (SELECT factor, late, sum(o) AS n FROM observed GROUP BY 1, 2) AS r USING (factor)
    LEFT JOIN observed AS o ON o.factor = v.factor AND o.value IS NOT DISTINCT FROM v.value AND o.late = r.late
),
factors AS (
    SELECT factor, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
           CAST(max(total) AS BIGINT) AS n,
           CASE WHEN count(DISTINCT late) = 2 THEN sum((o - e) ** 2 / e) END AS chi2
    FROM cells GROUP BY factor
)
SELECT *, sqrt(CASE WHEN chi2 IS NOT NULL THEN greatest(chi2 / n - (n_values - 1) / (n - 1), 0) END) AS strength FROM factors
