-- The landed files and their sizes.
SELECT
    folder, file_name, folder || '/' || file_name AS path,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM {{latest_lines}}
GROUP BY folder, file_name
