WITH marked AS (
    SELECT order_item_id AS line_id, customer_id, order_ts, customer_segment, customer_city, customer_state, customer_country,
           row(customer_segment, customer_city, customer_state, customer_country) IS DISTINCT FROM
               lag(row(customer_segment, customer_city, customer_state, customer_country)) OVER w AS changed
    FROM clean WHERE order_ts IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_item_id)
),
versioned AS (
    SELECT *, CAST(count_if(changed) OVER (PARTITION BY customer_id ORDER BY order_ts, line_id
                                           ROWS UNBOUNDED PRECEDING) AS INTEGER) AS customer_version
    FROM marked
),
products AS (
    SELECT product_card_id, valid_from, category_name, product_price,
           CAST(row_number() OVER (PARTITION BY product_card_id ORDER BY valid_from) AS INTEGER) AS product_version
    FROM product_catalog
)
SELECT f.line_id, f.order_date, f.customer_id, customer_version, customer_segment AS segment, customer_city AS city,
       customer_state AS state, customer_country AS country, f.product_id, product_version, trim(category_name) AS category,
       product_price AS list_price, f.net_sales, f.profit
FROM fact AS f
LEFT JOIN versioned AS v ON v.line_id = f.line_id
ASOF LEFT JOIN products AS p ON p.product_card_id = f.product_id AND p.valid_from <= f.order_date
