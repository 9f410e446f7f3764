SELECT
    order_status,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    CAST(sum(net_sales) AS DOUBLE) AS net_sales,
    CAST(sum(profit) AS DOUBLE) AS profit
FROM fact
GROUP BY order_status
