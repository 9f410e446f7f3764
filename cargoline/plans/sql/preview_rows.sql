SELECT order_item_id, order_id, order_date AS order_date_text, shipping_mode, sales
FROM order_export ORDER BY order_item_id LIMIT 5
