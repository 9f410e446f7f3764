SELECT 'order_customer_id' AS left_col, 'customer_id' AS right_col,
       coalesce(bool_and(order_customer_id IS NOT DISTINCT FROM customer_id), true) AS is_equal FROM order_export
UNION ALL
SELECT 'product_category_id', 'category_id',
       coalesce(bool_and(product_category_id IS NOT DISTINCT FROM category_id), true) FROM order_export
UNION ALL
SELECT 'order_item_cardprod_id', 'product_card_id',
       coalesce(bool_and(order_item_cardprod_id IS NOT DISTINCT FROM product_card_id), true) FROM order_export
