WITH msgs AS (
    SELECT * FROM order_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY update_id) = 1
),
scored AS (
    SELECT source, date_diff('second', event_time, received_time) AS lag,
           CASE WHEN event_time < max(event_time) OVER (PARTITION BY order_item_id ORDER BY update_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 1 ELSE 0 END AS out_of_order
    FROM msgs
)
SELECT source, count(*) AS messages, count(*) FILTER (WHERE lag > 86400) AS late_1d,
       round(100.0 * late_1d / count(*), 2) AS late_pct, round(avg(lag), 1) AS mean_lag_s,
       max(lag) AS max_lag_s, sum(out_of_order) AS out_of_order
FROM scored GROUP BY source
