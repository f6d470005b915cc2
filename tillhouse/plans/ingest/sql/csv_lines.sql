-- Every delivered master and sales line with its fields; null if its quoting is broken.
SELECT
    *,
    arrived_at = min(arrived_at) OVER (PARTITION BY folder, file_name) AS is_earliest,
    arrived_at = max(arrived_at) OVER (PARTITION BY folder, file_name) AS is_latest,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"\\]|\\.)*"[^,]*|[^",][^,]*|),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"[^,]*|[^",][^,]*|),', 1),
            lambda field: regexp_replace(
                regexp_extract(field, '^"((?:[^"\\]|\\.)*)"', 1), '\\(["\\])', '\1', 'g'
            ) || regexp_replace(field, '^"(?:[^"\\]|\\.)*"', '')
        )
    END AS fields
FROM landing_lines
WHERE folder IN ('master', 'sales')
