-- Raw sales rows per file.
SELECT _source_file AS source_file, count(*) AS row_count FROM raw_pos_sales GROUP BY ALL
