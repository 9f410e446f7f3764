SELECT d.segment, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_id) AS customers, sum(f.quantity) AS units,
       CAST(sum(f.gross_sales) AS DOUBLE) AS gross, CAST(sum(f.net_sales) AS DOUBLE) AS net,
       CAST(sum(f.profit) AS DOUBLE) AS profit,
       round(CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.net_sales) AS DOUBLE), 0), 4) AS margin
FROM fact AS f LEFT JOIN dim_customer AS d USING (customer_id)
GROUP BY d.segment
