-- The arrays under the weather document's daily object.
WITH members AS (
    SELECT
        source_file, unnest(json_keys(document, '$.daily')) AS series,
        unnest(document -> '$.daily.*') AS content
    FROM {{landed_documents}}
    WHERE folder = 'weather'
)
SELECT
    series,
    json_array_length(content)::BIGINT AS value_count,
    len(list_filter(json_type(content, '$[*]'), lambda kind: kind = 'NULL')) AS null_count,
    source_file
FROM members
WHERE json_type(content) = 'ARRAY'
