SELECT count(*) FILTER (WHERE is_cancelled = 0) AS eligible_lines,
       count(*) FILTER (WHERE is_cancelled = 0 AND is_late = 1) AS late_lines,
       round(100.0 * late_lines / nullif(eligible_lines, 0), 1) AS late_pct
FROM clean
