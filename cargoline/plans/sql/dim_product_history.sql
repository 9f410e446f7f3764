SELECT product_card_id AS product_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       valid_from,
       CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       regexp_replace(product_name, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_name,
       regexp_replace(category_name, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS category_name,
       regexp_replace(department_name, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')
           AS department_name,
       product_price AS price,
       product_status AS status,
       lead(valid_from) OVER w IS NULL AS is_current
FROM product_catalog
WINDOW w AS (PARTITION BY product_card_id ORDER BY valid_from)
