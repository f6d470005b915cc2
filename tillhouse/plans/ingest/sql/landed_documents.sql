-- Each landed JSON file that a feed takes; the document is null if it is invalid.
WITH files AS (
    SELECT folder, file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM {{latest_lines}}
    WHERE (folder = 'competitor' AND file_name LIKE '%.json')
        OR (folder = 'weather' AND file_name = 'weather_berlin.json')
    GROUP BY folder, file_name
)
SELECT
    folder, folder || '/' || file_name AS source_file,
    CASE WHEN json_valid(text) THEN text::JSON END AS document
FROM files
