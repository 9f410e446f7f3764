SELECT
    CASE WHEN discount_pct = 0 THEN '0'
         WHEN discount_pct > 0 AND discount_pct <= 5 THEN '(0,5]'
         WHEN discount_pct > 5 AND discount_pct <= 10 THEN '(5,10]'
         WHEN discount_pct > 10 AND discount_pct <= 15 THEN '(10,15]'
         WHEN discount_pct > 15 AND discount_pct <= 20 THEN '(15,20]'
         WHEN discount_pct > 20 THEN '>20' END AS band,
    count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
    CAST(sum(gross_sales) AS DOUBLE) AS gross, CAST(sum(discount) AS DOUBLE) AS discount,
    CAST(sum(net_sales) AS DOUBLE) AS net, CAST(sum(profit) AS DOUBLE) AS profit,
    round(CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(net_sales) AS DOUBLE), 0), 4) AS margin
FROM fact GROUP BY 1
