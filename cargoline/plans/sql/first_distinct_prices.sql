SELECT product_price AS value, min(order_item_id) AS first_line_id
FROM order_export WHERE product_price IS NOT NULL
GROUP BY product_price ORDER BY first_line_id, value LIMIT 5
