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
)
SELECT update_id, order_item_id, reason, received_time FROM checked WHERE reason IS NOT NULL
