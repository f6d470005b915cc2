-- The landed sales rows with lineage, as the raw table receives them.
SELECT *, source_file AS _source_file, NULL::TIMESTAMPTZ AS _loaded_at FROM {{ingest_sales_files}}
