SELECT 'order_item_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT order_item_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT order_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT customer_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT order_customer_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'product_card_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT product_card_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_item_cardprod_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT order_item_cardprod_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'category_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT category_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'product_category_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT product_category_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'department_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT department_id IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'category_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT category_name IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'department_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT department_name IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'product_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT product_name IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'product_image' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT product_image IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'product_description' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT product_description IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'product_price' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (product_price IS NULL OR isnan(product_price))) AS non_null FROM order_export
UNION ALL SELECT 'order_item_product_price' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_item_product_price IS NULL OR isnan(order_item_product_price))) AS non_null FROM order_export
UNION ALL SELECT 'product_status' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT product_status IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_fname' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_fname IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_lname' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_lname IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_email' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_email IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_password' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_password IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_street' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_street IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_zipcode' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (customer_zipcode IS NULL OR isnan(customer_zipcode))) AS non_null FROM order_export
UNION ALL SELECT 'customer_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_city IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_state IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_country' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_country IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'customer_segment' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT customer_segment IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'latitude' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude))) AS non_null FROM order_export
UNION ALL SELECT 'longitude' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude))) AS non_null FROM order_export
UNION ALL SELECT 'market' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT market IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_region' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT order_region IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_country' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT order_country IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT order_state IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT order_city IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_zipcode' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_zipcode IS NULL OR isnan(order_zipcode))) AS non_null FROM order_export
UNION ALL SELECT 'order_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT order_date IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'shipping_date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT shipping_date IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'shipping_mode' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT shipping_mode IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'days_for_shipment_scheduled' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT days_for_shipment_scheduled IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'days_for_shipping_real' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT days_for_shipping_real IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'delivery_status' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT delivery_status IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'late_delivery_risk' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT late_delivery_risk IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_status' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT order_status IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT type IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'order_item_quantity' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT order_item_quantity IS NULL) AS non_null FROM order_export
UNION ALL SELECT 'sales' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (sales IS NULL OR isnan(sales))) AS non_null FROM order_export
UNION ALL SELECT 'order_item_discount_rate' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_item_discount_rate IS NULL OR isnan(order_item_discount_rate))) AS non_null FROM order_export
UNION ALL SELECT 'order_item_discount' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_item_discount IS NULL OR isnan(order_item_discount))) AS non_null FROM order_export
UNION ALL SELECT 'order_item_total' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_item_total IS NULL OR isnan(order_item_total))) AS non_null FROM order_export
UNION ALL SELECT 'sales_per_customer' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (sales_per_customer IS NULL OR isnan(sales_per_customer))) AS non_null FROM order_export
UNION ALL SELECT 'order_profit_per_order' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_profit_per_order IS NULL OR isnan(order_profit_per_order))) AS non_null FROM order_export
UNION ALL SELECT 'benefit_per_order' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (benefit_per_order IS NULL OR isnan(benefit_per_order))) AS non_null FROM order_export
UNION ALL SELECT 'order_item_profit_ratio' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (order_item_profit_ratio IS NULL OR isnan(order_item_profit_ratio))) AS non_null FROM order_export
