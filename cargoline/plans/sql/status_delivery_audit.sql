SELECT order_status, delivery_status, count(DISTINCT order_id) AS orders,
       coalesce(order_status IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT')
                AND delivery_status IN ('Late delivery', 'Shipping on time', 'Advance shipping'), false)
           AS is_inconsistent
FROM fact GROUP BY order_status, delivery_status
