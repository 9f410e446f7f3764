SELECT min(order_ts) AS first_ts, max(order_ts) AS last_ts,
       count(*) FILTER (WHERE ship_ts < order_ts) AS shipped_before_order
FROM clean
