SELECT CASE grouping(g.market, g.region, g.country) WHEN 0 THEN 'country' WHEN 1 THEN 'region'
            WHEN 3 THEN 'market' ELSE 'total' END AS level,
       g.market, g.region, g.country,
       count(*) AS lines, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.net_sales) AS DOUBLE) AS net, CAST(sum(f.profit) AS DOUBLE) AS profit,
       round(CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.net_sales) AS DOUBLE), 0), 4) AS margin
FROM fact AS f LEFT JOIN dim_geography AS g USING (geography_id)
GROUP BY ROLLUP (g.market, g.region, g.country)
