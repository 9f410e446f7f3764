SELECT 'staging.order_lines' AS table_name, count(*) AS n_rows FROM clean
UNION ALL SELECT 'dw.dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dw.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dw.dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dw.dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dw.dim_shipping', count(*) FROM dim_shipping
UNION ALL SELECT 'dw.fact_order_lines', count(*) FROM fact
