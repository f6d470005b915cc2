-- The landed master rows with lineage, as the raw tables receive them.
SELECT *, source_file AS _source_file, NULL::TIMESTAMPTZ AS _loaded_at FROM {{ingest_master_files}}
