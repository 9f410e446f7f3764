WITH per_column AS (
    SELECT 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_customer_id' AS column_name, count(*) FILTER (WHERE order_customer_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'product_card_id' AS column_name, count(*) FILTER (WHERE product_card_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_cardprod_id' AS column_name, count(*) FILTER (WHERE order_item_cardprod_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'product_category_id' AS column_name, count(*) FILTER (WHERE product_category_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'department_id' AS column_name, count(*) FILTER (WHERE department_id IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'department_name' AS column_name, count(*) FILTER (WHERE department_name IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'product_image' AS column_name, count(*) FILTER (WHERE product_image IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'product_description' AS column_name, count(*) FILTER (WHERE product_description IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'product_price' AS column_name, count(*) FILTER (WHERE (product_price IS NULL OR isnan(product_price))) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_product_price' AS column_name, count(*) FILTER (WHERE (order_item_product_price IS NULL OR isnan(order_item_product_price))) AS nulls FROM order_export
    UNION ALL SELECT 'product_status' AS column_name, count(*) FILTER (WHERE product_status IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_fname' AS column_name, count(*) FILTER (WHERE customer_fname IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_lname' AS column_name, count(*) FILTER (WHERE customer_lname IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_email' AS column_name, count(*) FILTER (WHERE customer_email IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_password' AS column_name, count(*) FILTER (WHERE customer_password IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_street' AS column_name, count(*) FILTER (WHERE customer_street IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_zipcode' AS column_name, count(*) FILTER (WHERE (customer_zipcode IS NULL OR isnan(customer_zipcode))) AS nulls FROM order_export
    UNION ALL SELECT 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_country' AS column_name, count(*) FILTER (WHERE customer_country IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'customer_segment' AS column_name, count(*) FILTER (WHERE customer_segment IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'latitude' AS column_name, count(*) FILTER (WHERE (latitude IS NULL OR isnan(latitude))) AS nulls FROM order_export
    UNION ALL SELECT 'longitude' AS column_name, count(*) FILTER (WHERE (longitude IS NULL OR isnan(longitude))) AS nulls FROM order_export
    UNION ALL SELECT 'market' AS column_name, count(*) FILTER (WHERE market IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_region' AS column_name, count(*) FILTER (WHERE order_region IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_country' AS column_name, count(*) FILTER (WHERE order_country IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_state' AS column_name, count(*) FILTER (WHERE order_state IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_city' AS column_name, count(*) FILTER (WHERE order_city IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_zipcode' AS column_name, count(*) FILTER (WHERE (order_zipcode IS NULL OR isnan(order_zipcode))) AS nulls FROM order_export
    UNION ALL SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'shipping_date' AS column_name, count(*) FILTER (WHERE shipping_date IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'shipping_mode' AS column_name, count(*) FILTER (WHERE shipping_mode IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'days_for_shipment_scheduled' AS column_name, count(*) FILTER (WHERE days_for_shipment_scheduled IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'days_for_shipping_real' AS column_name, count(*) FILTER (WHERE days_for_shipping_real IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'delivery_status' AS column_name, count(*) FILTER (WHERE delivery_status IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'late_delivery_risk' AS column_name, count(*) FILTER (WHERE late_delivery_risk IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_quantity' AS column_name, count(*) FILTER (WHERE order_item_quantity IS NULL) AS nulls FROM order_export
    UNION ALL SELECT 'sales' AS column_name, count(*) FILTER (WHERE (sales IS NULL OR isnan(sales))) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_discount_rate' AS column_name, count(*) FILTER (WHERE (order_item_discount_rate IS NULL OR isnan(order_item_discount_rate))) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_discount' AS column_name, count(*) FILTER (WHERE (order_item_discount IS NULL OR isnan(order_item_discount))) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_total' AS column_name, count(*) FILTER (WHERE (order_item_total IS NULL OR isnan(order_item_total))) AS nulls FROM order_export
    UNION ALL SELECT 'sales_per_customer' AS column_name, count(*) FILTER (WHERE (sales_per_customer IS NULL OR isnan(sales_per_customer))) AS nulls FROM order_export
    UNION ALL SELECT 'order_profit_per_order' AS column_name, count(*) FILTER (WHERE (order_profit_per_order IS NULL OR isnan(order_profit_per_order))) AS nulls FROM order_export
    UNION ALL SELECT 'benefit_per_order' AS column_name, count(*) FILTER (WHERE (benefit_per_order IS NULL OR isnan(benefit_per_order))) AS nulls FROM order_export
    UNION ALL SELECT 'order_item_profit_ratio' AS column_name, count(*) FILTER (WHERE (order_item_profit_ratio IS NULL OR isnan(order_item_profit_ratio))) AS nulls FROM order_export
)
SELECT column_name, nulls, round(100.0 * nulls / (SELECT count(*) FROM order_export), 2) AS pct_null
FROM per_column WHERE nulls > 0
