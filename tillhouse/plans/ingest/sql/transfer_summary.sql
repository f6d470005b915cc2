-- Files and bytes copied and skipped, in both modes.
WITH totals AS (
    SELECT
        overwrite_mode, scope AS folder,
        count(file_name) FILTER (overwrite_mode OR NOT has_landed) AS files_copied,
        count(file_name) FILTER (has_landed AND NOT overwrite_mode) AS files_skipped,
        coalesce(sum(size_bytes) FILTER (overwrite_mode OR NOT has_landed), 0)::BIGINT
            AS bytes_copied
    FROM (VALUES (false), (true)) AS modes(overwrite_mode)
    CROSS JOIN (VALUES ('master'), ('sales'), ('competitor'), ('all')) AS scopes(scope)
    LEFT JOIN {{offered_files}} AS offered ON scope IN (offered.folder, 'all')
    GROUP BY overwrite_mode, scope
)
SELECT
    *,
    CASE
        WHEN bytes_copied < pow(1024, 1) THEN printf('%.1f B', bytes_copied / pow(1024, 0))
        WHEN bytes_copied < pow(1024, 2) THEN printf('%.1f KB', bytes_copied / pow(1024, 1))
        WHEN bytes_copied < pow(1024, 3) THEN printf('%.1f MB', bytes_copied / pow(1024, 2))
        WHEN bytes_copied < pow(1024, 4) THEN printf('%.1f GB', bytes_copied / pow(1024, 3))
        ELSE printf('%.1f TB', bytes_copied / pow(1024, 4))
    END AS size_text
FROM totals
