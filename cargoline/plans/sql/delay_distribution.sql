SELECT shipping_mode, delay_days, lines,
       round(lines / sum(lines) OVER (PARTITION BY shipping_mode), 4) AS share,
       round(sum(lines) OVER (PARTITION BY shipping_mode ORDER BY delay_days)
             / sum(lines) OVER (PARTITION BY shipping_mode), 4) AS cum_share
FROM (
    SELECT s.shipping_mode, f.delay_days, count(*) AS lines
    FROM fact AS f LEFT JOIN dim_shipping AS s USING (shipping_id)
    WHERE f.is_cancelled = 0 AND f.delay_days IS NOT NULL
    GROUP BY 1, 2
)
