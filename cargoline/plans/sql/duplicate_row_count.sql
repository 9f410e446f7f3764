SELECT (SELECT count(*) FROM order_export) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export))
    AS duplicates
