-- The first five sales files by name.
SELECT source_file, (row_number() OVER (ORDER BY source_file))::INTEGER AS file_no, row_count
FROM {{rows_per_source_file}}
QUALIFY file_no <= 5
