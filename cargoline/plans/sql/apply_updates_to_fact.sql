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
)
SELECT f.line_id,
       CASE WHEN c.line_id IS NULL THEN f.order_status ELSE c.status END AS order_status,
       CASE WHEN c.line_id IS NULL THEN f.delivery_status ELSE c.delivery END AS delivery_status,
       CASE WHEN c.line_id IS NULL THEN f.actual_days ELSE c.new_days END AS actual_days,
       CASE WHEN c.line_id IS NULL THEN f.ship_date ELSE c.new_ship END AS ship_date,
       CASE WHEN c.line_id IS NULL THEN f.delay_days ELSE c.new_days - f.scheduled_days END AS delay_days,
       CASE WHEN c.line_id IS NULL THEN f.is_late
            WHEN c.new_days - f.scheduled_days > 0 THEN 1 ELSE 0 END AS is_late,
       CASE WHEN c.line_id IS NULL THEN f.is_cancelled
            WHEN c.status IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 1 ELSE 0 END AS is_cancelled,
       CASE WHEN c.line_id IS NULL THEN f.is_fraud WHEN c.status = 'SUSPECTED_FRAUD' THEN 1 ELSE 0 END AS is_fraud,
       c.line_id IS NOT NULL AS updated
FROM fact AS f LEFT JOIN current_status AS c USING (line_id)
