WITH marked AS (
    SELECT customer_id, order_ts, order_item_id, customer_segment, customer_city, customer_state, customer_country,
           CASE WHEN row_number() OVER w = 1
                  OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER w
                  OR customer_city IS DISTINCT FROM lag(customer_city) OVER w
                  OR customer_state IS DISTINCT FROM lag(customer_state) OVER w
                  OR customer_country IS DISTINCT FROM lag(customer_country) OVER w
                THEN 1 ELSE 0 END AS start
    FROM clean WHERE order_ts IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_item_id)
),
versioned AS (
    SELECT *, sum(start) OVER (PARTITION BY customer_id ORDER BY order_ts, order_item_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
)
SELECT customer_id, CAST(version AS INTEGER) AS version, customer_segment AS segment, customer_city AS city,
       customer_state AS state, customer_country AS country, order_ts AS valid_from,
       lead(order_ts) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM versioned WHERE start = 1
