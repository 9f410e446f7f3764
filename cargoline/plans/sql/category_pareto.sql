WITH per_category AS (
    SELECT p.category, sum(f.profit) AS pr
    FROM fact AS f LEFT JOIN dim_product AS p USING (product_id) GROUP BY p.category
),
ranked AS (
    SELECT category, CAST(pr AS DOUBLE) AS profit,
           CAST(row_number() OVER (ORDER BY pr DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
           CAST(pr AS DOUBLE) / nullif(CAST(sum(pr) OVER () AS DOUBLE), 0) AS share,
           CAST(sum(pr) OVER (ORDER BY pr DESC, category ASC NULLS LAST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / nullif(CAST(sum(pr) OVER () AS DOUBLE), 0) AS cum_share
    FROM per_category
)
SELECT *, cum_share - share < 0.8 AS in_core FROM ranked
