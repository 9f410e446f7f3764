WITH ranges AS (
    SELECT product_card_id AS pid, valid_from AS f,
           lead(valid_from) OVER (PARTITION BY product_card_id ORDER BY valid_from) AS u,
           product_price AS cp
    FROM product_catalog
),
matched AS (
    SELECT c.product_card_id, c.product_price, r.pid, r.cp
    FROM clean AS c LEFT JOIN ranges AS r
      ON r.pid = c.product_card_id AND r.f <= CAST(c.order_ts AS DATE)
     AND (r.u IS NULL OR CAST(c.order_ts AS DATE) < r.u)
)
SELECT product_card_id AS product_id, count(*) AS n_lines,
       count(*) FILTER (WHERE pid IS NULL) AS no_version_lines,
       count(*) FILTER (WHERE pid IS NOT NULL AND abs(product_price - cp) > 0.005) AS mismatched_lines,
       max(CASE WHEN pid IS NOT NULL THEN abs(product_price - cp) END) AS max_abs_diff
FROM matched GROUP BY 1
