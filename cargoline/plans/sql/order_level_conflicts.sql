WITH per_order AS (
    SELECT order_id,
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 AS customer_id,
           count(DISTINCT order_ts) + max(CASE WHEN order_ts IS NULL THEN 1 ELSE 0 END) > 1 AS order_ts,
           count(DISTINCT ship_ts) + max(CASE WHEN ship_ts IS NULL THEN 1 ELSE 0 END) > 1 AS ship_ts,
           count(DISTINCT shipping_mode) + max(CASE WHEN shipping_mode IS NULL THEN 1 ELSE 0 END) > 1 AS shipping_mode,
           count(DISTINCT scheduled_days) + max(CASE WHEN scheduled_days IS NULL THEN 1 ELSE 0 END) > 1 AS scheduled_days,
           count(DISTINCT actual_days) + max(CASE WHEN actual_days IS NULL THEN 1 ELSE 0 END) > 1 AS actual_days,
           count(DISTINCT order_status) + max(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) > 1 AS order_status,
           count(DISTINCT delivery_status) + max(CASE WHEN delivery_status IS NULL THEN 1 ELSE 0 END) > 1 AS delivery_status,
           count(DISTINCT type) + max(CASE WHEN type IS NULL THEN 1 ELSE 0 END) > 1 AS type,
           count(DISTINCT market) + max(CASE WHEN market IS NULL THEN 1 ELSE 0 END) > 1 AS market,
           count(DISTINCT order_region) + max(CASE WHEN order_region IS NULL THEN 1 ELSE 0 END) > 1 AS order_region,
           count(DISTINCT order_country) + max(CASE WHEN order_country IS NULL THEN 1 ELSE 0 END) > 1 AS order_country,
           count(DISTINCT order_state) + max(CASE WHEN order_state IS NULL THEN 1 ELSE 0 END) > 1 AS order_state,
           count(DISTINCT order_city) + max(CASE WHEN order_city IS NULL THEN 1 ELSE 0 END) > 1 AS order_city
    FROM clean GROUP BY order_id
)
SELECT 'customer_id' AS field_name, count(*) FILTER (WHERE customer_id) AS conflicting_orders FROM per_order
UNION ALL SELECT 'order_ts' AS field_name, count(*) FILTER (WHERE order_ts) AS conflicting_orders FROM per_order
UNION ALL SELECT 'ship_ts' AS field_name, count(*) FILTER (WHERE ship_ts) AS conflicting_orders FROM per_order
UNION ALL SELECT 'shipping_mode' AS field_name, count(*) FILTER (WHERE shipping_mode) AS conflicting_orders FROM per_order
UNION ALL SELECT 'scheduled_days' AS field_name, count(*) FILTER (WHERE scheduled_days) AS conflicting_orders FROM per_order
UNION ALL SELECT 'actual_days' AS field_name, count(*) FILTER (WHERE actual_days) AS conflicting_orders FROM per_order
UNION ALL SELECT 'order_status' AS field_name, count(*) FILTER (WHERE order_status) AS conflicting_orders FROM per_order
UNION ALL SELECT 'delivery_status' AS field_name, count(*) FILTER (WHERE delivery_status) AS conflicting_orders FROM per_order
UNION ALL SELECT 'type' AS field_name, count(*) FILTER (WHERE type) AS conflicting_orders FROM per_order
UNION ALL SELECT 'market' AS field_name, count(*) FILTER (WHERE market) AS conflicting_orders FROM per_order
UNION ALL SELECT 'order_region' AS field_name, count(*) FILTER (WHERE order_region) AS conflicting_orders FROM per_order
UNION ALL SELECT 'order_country' AS field_name, count(*) FILTER (WHERE order_country) AS conflicting_orders FROM per_order
UNION ALL SELECT 'order_state' AS field_name, count(*) FILTER (WHERE order_state) AS conflicting_orders FROM per_order
UNION ALL SELECT 'order_city' AS field_name, count(*) FILTER (WHERE order_city) AS conflicting_orders FROM per_order
