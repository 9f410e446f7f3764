WITH long AS (
    UNPIVOT (
        SELECT category_name, department_name, product_name, product_image, product_description,
               customer_fname, customer_lname, customer_email, customer_password, customer_street,
               customer_city, customer_state, customer_country, customer_segment, market, order_region,
               order_country, order_state, order_city, order_date, shipping_date, shipping_mode,
               delivery_status, order_status, type
        FROM order_export
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, trim(regexp_replace(value, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS normalized_value,
       count(DISTINCT value) AS raw_variants, count(*) AS n_rows
FROM long WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
