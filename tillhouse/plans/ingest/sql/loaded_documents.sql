-- The valid landed documents with lineage, as the raw tables receive them.
SELECT
    folder, document::VARCHAR AS raw_json, source_file AS _source_file,
    NULL::TIMESTAMPTZ AS _loaded_at
FROM {{landed_documents}}
WHERE document IS NOT NULL
