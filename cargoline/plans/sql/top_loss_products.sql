SELECT CAST(row_number() OVER (ORDER BY loss_total, product_id) AS INTEGER) AS rank, *
FROM (
    SELECT f.product_id, max(p.product) AS product, count(*) FILTER (WHERE f.profit < 0) AS loss_lines,
           CAST(sum(CASE WHEN f.profit < 0 THEN f.profit END) AS DOUBLE) AS loss_total,
           CAST(sum(f.profit) AS DOUBLE) AS profit_total
    FROM fact AS f LEFT JOIN dim_product AS p USING (product_id)
    GROUP BY f.product_id
    HAVING count(*) FILTER (WHERE f.profit < 0) > 0
)
QUALIFY rank <= 20
