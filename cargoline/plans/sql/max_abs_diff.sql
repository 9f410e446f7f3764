SELECT 'benefit_per_order' AS left_col, 'order_profit_per_order' AS right_col,
       max(abs(benefit_per_order - order_profit_per_order)) AS max_diff FROM order_export
UNION ALL
SELECT 'order_item_product_price', 'product_price', max(abs(order_item_product_price - product_price))
FROM order_export
UNION ALL
SELECT 'sales_per_customer', 'order_item_total', max(abs(sales_per_customer - order_item_total)) FROM order_export
