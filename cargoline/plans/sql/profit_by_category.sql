SELECT
    p.category,
    count(*) AS lines,
    CAST(coalesce(sum(CASE WHEN f.profit > 0 THEN f.profit END), 0) AS DOUBLE) AS gains,
    CAST(coalesce(sum(CASE WHEN f.profit < 0 THEN f.profit END), 0) AS DOUBLE) AS losses,
    sum(f.is_loss) AS loss_lines,
    CAST(sum(f.profit) AS DOUBLE) AS profit,
    CAST(sum(f.net_sales) AS DOUBLE) AS net,
    round(CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.net_sales) AS DOUBLE), 0), 4) AS margin
FROM fact AS f LEFT JOIN dim_product AS p USING (product_id)
GROUP BY p.category
