-- Each sales file's first delivery against its latest.
WITH files AS (
    SELECT file_name, count(DISTINCT arrived_at) AS deliveries
    FROM landing_lines
    WHERE folder = 'sales'
        AND regexp_full_match(file_name, 'pos_sales_\d{4}_(0[1-9]|1[0-2])(_\d+)?\.csv')
    GROUP BY file_name
), delivered AS {{delivered_sales}},
earliest AS (SELECT * EXCLUDE (is_earliest, is_latest) FROM delivered WHERE is_earliest),
latest AS (SELECT * EXCLUDE (is_earliest, is_latest) FROM delivered WHERE is_latest),
removed AS (FROM earliest EXCEPT ALL FROM latest),
added AS (FROM latest EXCEPT ALL FROM earliest)
SELECT
    file_name, deliveries,
    (SELECT count(*) FROM earliest WHERE file_name = files.file_name) AS rows_before,
    (SELECT count(*) FROM latest WHERE file_name = files.file_name) AS rows_after,
    (SELECT count(*) FROM removed WHERE file_name = files.file_name) AS rows_removed,
    (SELECT count(*) FROM added WHERE file_name = files.file_name) AS rows_added
FROM files
