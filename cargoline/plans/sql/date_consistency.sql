SELECT min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) FILTER (WHERE order_date IS NULL) AS no_order_date,
       count(*) FILTER (WHERE ship_date IS NULL) AS no_ship_date,
       count(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order
FROM fact
