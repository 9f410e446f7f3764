SELECT delivery_status,
       count(*) FILTER (WHERE NOT coalesce(days_for_shipping_real > days_for_shipment_scheduled, false)) AS not_late,
       count(*) FILTER (WHERE coalesce(days_for_shipping_real > days_for_shipment_scheduled, false)) AS late
FROM order_export GROUP BY delivery_status
