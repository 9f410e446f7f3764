SELECT
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(quantity) AS units,
    CAST(sum(gross_sales) AS DOUBLE) AS gross,
    CAST(sum(discount) AS DOUBLE) AS discount,
    CAST(sum(net_sales) AS DOUBLE) AS net,
    CAST(sum(profit) AS DOUBLE) AS profit,
    round(CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(net_sales) AS DOUBLE), 0), 4) AS margin,
    sum(is_loss) AS loss_lines,
    count(DISTINCT CASE WHEN is_cancelled = 0 THEN order_id END) AS eligible,
    count(DISTINCT CASE WHEN is_cancelled = 0 AND is_late = 1 THEN order_id END) AS late,
    round(100.0 * late / nullif(eligible, 0), 2) AS late_pct
FROM fact
