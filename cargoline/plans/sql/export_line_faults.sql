SELECT order_item_id, 'outside_calendar' AS reason, order_id FROM clean WHERE order_ts IS NULL OR year(order_ts) NOT BETWEEN 2015 AND 2018
UNION ALL SELECT order_item_id, 'shipped_before_order', order_id FROM clean WHERE ship_ts < order_ts
UNION ALL SELECT order_item_id, 'days_mismatch', order_id FROM clean WHERE CAST(ship_ts AS DATE) - CAST(order_ts AS DATE) <> actual_days
UNION ALL SELECT order_item_id, 'label_mismatch', order_id FROM clean
WHERE is_cancelled = 0 AND sign(delay_days) <> CASE delivery_status WHEN 'Late delivery' THEN 1 WHEN 'Shipping on time' THEN 0 WHEN 'Advance shipping' THEN -1 END
UNION ALL SELECT order_item_id, 'cancel_mismatch', order_id FROM clean WHERE (delivery_status = 'Shipping canceled') <> (is_cancelled = 1)
UNION ALL SELECT order_item_id, 'gross_mismatch', order_id FROM clean WHERE abs(sales - product_price * order_item_quantity) > 0.015
UNION ALL SELECT order_item_id, 'net_mismatch', order_id FROM clean WHERE abs(order_item_total - (sales - order_item_discount)) > 0.015
