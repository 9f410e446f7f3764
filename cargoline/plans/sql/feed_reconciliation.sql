WITH msgs AS (
    SELECT * FROM order_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY update_id) = 1
),
known AS (SELECT DISTINCT order_item_id FROM order_export),
checked AS (
    SELECT m.*,
           upper(regexp_replace(m.order_status, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS status,
           regexp_replace(m.delivery_status, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS delivery,
           try_strptime(m.shipping_date, '%m/%d/%Y %H:%M') AS ship_ts,
           CASE WHEN k.order_item_id IS NULL THEN 'unknown_line'
                WHEN status IS NULL OR status NOT IN ('COMPLETE', 'CLOSED', 'PENDING', 'PENDING_PAYMENT', 'PROCESSING',
                                                     'ON_HOLD', 'PAYMENT_REVIEW', 'CANCELED', 'SUSPECTED_FRAUD')
                    THEN 'bad_status'
                WHEN m.shipping_date IS NOT NULL AND ship_ts IS NULL THEN 'bad_shipping_date' END AS reason
    FROM msgs AS m LEFT JOIN known AS k USING (order_item_id)
),
current_status AS (
    SELECT order_item_id AS line_id, status, delivery, actual_days AS new_days, CAST(ship_ts AS DATE) AS new_ship
    FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY event_time DESC, update_id DESC) = 1
),
joined AS (SELECT * FROM fact AS f JOIN current_status AS c USING (line_id)),
totals AS (
    SELECT count(*) AS lines,
           count(*) FILTER (WHERE order_status IS DISTINCT FROM status) AS d_status,
           count(*) FILTER (WHERE delivery_status IS DISTINCT FROM delivery) AS d_delivery,
           count(*) FILTER (WHERE actual_days IS DISTINCT FROM new_days) AS d_days,
           count(*) FILTER (WHERE ship_date IS DISTINCT FROM new_ship) AS d_ship,
           avg(CASE WHEN actual_days IS DISTINCT FROM new_days THEN new_days - actual_days END) AS shift
    FROM joined
)
SELECT 'order_status' AS field_name, lines AS lines_with_status, d_status AS changed_lines,
       CAST(NULL AS DOUBLE) AS mean_change_days FROM totals
UNION ALL SELECT 'delivery_status', lines, d_delivery, NULL FROM totals
UNION ALL SELECT 'actual_days', lines, d_days, shift FROM totals
UNION ALL SELECT 'ship_date', lines, d_ship, NULL FROM totals
