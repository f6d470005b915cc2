-- The accepted lines of each sales file's first delivery.
SELECT * EXCLUDE (is_earliest, is_latest) FROM {{delivered_sales}} WHERE is_earliest
