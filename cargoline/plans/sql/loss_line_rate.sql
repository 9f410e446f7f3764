SELECT round(100.0 * count(*) FILTER (WHERE order_profit_per_order < 0) / count(*), 1) AS loss_pct
FROM order_export
