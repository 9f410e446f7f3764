SELECT count(*) AS n_rows, count(line_id) AS non_null, count(DISTINCT line_id) AS n_distinct,
       count(*) - count(DISTINCT line_id) AS possible_duplicates
FROM fact
