SELECT 'staging' AS origin, count(*) AS n_rows, sum(order_item_quantity) AS units,
       CAST(sum(CAST(sales AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS gross,
       CAST(sum(CAST(order_item_total AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS net,
       CAST(sum(CAST(order_profit_per_order AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS profit
FROM clean
UNION ALL
SELECT 'fact', count(*), sum(quantity),
       CAST(sum(gross_sales) AS DECIMAL(38, 2)), CAST(sum(net_sales) AS DECIMAL(38, 2)),
       CAST(sum(profit) AS DECIMAL(38, 2))
FROM fact
