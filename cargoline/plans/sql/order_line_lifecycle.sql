WITH msgs AS (
    SELECT DISTINCT ON (update_id) *,
           upper(regexp_replace(order_status, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS status
    FROM order_updates
),
valid AS (
    SELECT *, lag(status) OVER (PARTITION BY order_item_id ORDER BY event_time, update_id) AS before
    FROM msgs
    WHERE order_item_id IN (SELECT order_item_id FROM order_export)
      AND status IN ('COMPLETE', 'CLOSED', 'PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'ON_HOLD', 'PAYMENT_REVIEW',
                     'CANCELED', 'SUSPECTED_FRAUD')
      AND (shipping_date IS NULL OR try_strptime(shipping_date, '%m/%d/%Y %H:%M') IS NOT NULL)
),
lines AS (
    SELECT order_item_id,
           min(event_time) FILTER (status = 'PENDING_PAYMENT') AS pending_payment_at,
           min(event_time) FILTER (status = 'PROCESSING') AS processing_at,
           min(event_time) FILTER (status = 'COMPLETE') AS complete_at,
           min(event_time) FILTER (status = 'CLOSED') AS closed_at,
           min(event_time) FILTER (status IN ('CANCELED', 'SUSPECTED_FRAUD')) AS cancelled_at,
           min(event_time) FILTER (actual_days IS NOT NULL AND status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')) AS delivered_at,
           count_if(before IS NOT NULL AND before <> status) AS status_changes
    FROM valid GROUP BY 1
)
SELECT order_item_id, order_ts, pending_payment_at, processing_at, complete_at, closed_at, cancelled_at, delivered_at,
       status_changes, (epoch_us(delivered_at) - epoch_us(order_ts)) / 3.6e9 AS hours_to_delivery
FROM lines LEFT JOIN clean USING (order_item_id)
