-- What became of each landed competitor document.
SELECT
    source_file,
    document IS NOT NULL AS copied,
    CASE WHEN json_type(document, '$.source') = 'VARCHAR' THEN document ->> '$.source' END
        AS feed_source,
    CASE WHEN json_type(document, '$.records') = 'ARRAY'
        THEN json_array_length(document, '$.records')::BIGINT END AS record_count
FROM {{landed_documents}}
WHERE folder = 'competitor'
