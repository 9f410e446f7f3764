SELECT count(*) AS n_rows, 42 AS n_columns, sum(is_cancelled) AS cancelled_lines,
       round(100.0 * count(*) FILTER (WHERE is_late = 1 AND is_cancelled = 0)
             / nullif(count(*) FILTER (WHERE is_cancelled = 0), 0), 1) AS late_line_pct
FROM clean
