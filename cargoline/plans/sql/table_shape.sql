SELECT count(*) AS n_rows, 53 AS n_columns FROM order_export
