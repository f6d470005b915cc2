-- The offered files that have not landed.
SELECT
    folder || '/' || file_name AS path, size_bytes,
    CASE
        WHEN size_bytes < pow(1024, 1) THEN printf('%.1f B', size_bytes / pow(1024, 0))
        WHEN size_bytes < pow(1024, 2) THEN printf('%.1f KB', size_bytes / pow(1024, 1))
        WHEN size_bytes < pow(1024, 3) THEN printf('%.1f MB', size_bytes / pow(1024, 2))
        WHEN size_bytes < pow(1024, 4) THEN printf('%.1f GB', size_bytes / pow(1024, 3))
        ELSE printf('%.1f TB', size_bytes / pow(1024, 4))
    END AS size_text
FROM {{offered_files}}
WHERE NOT has_landed
