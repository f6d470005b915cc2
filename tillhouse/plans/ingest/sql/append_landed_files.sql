-- Every well-named delivery with its outcome, and the rows that it adds.
WITH deliveries AS (
    SELECT folder, file_name, arrived_at, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM landing_lines
    JOIN {{landed_names}} USING (folder)
    WHERE regexp_full_match(file_name, pattern)
    GROUP BY ALL
), checked AS (
    SELECT *, file_name LIKE '%.csv' AS is_csv, is_csv OR json_valid(text) AS is_valid,
           CASE WHEN NOT is_csv AND is_valid THEN text::JSON END AS document
    FROM deliveries
), record_counts AS (
    SELECT folder, file_name, arrived_at, count(*) AS records FROM {{csv_records}} GROUP BY ALL
)
SELECT
    'RAW_' || CASE folder
        WHEN 'master' THEN upper(regexp_replace(file_name, '(_\d+)?\.csv', ''))
        WHEN 'sales' THEN 'POS_SALES' WHEN 'weather' THEN 'WEATHER' ELSE 'COMPETITOR_PRICES'
    END AS table_name,
    folder || '/'
        || if(folder = 'sales', format('year={}/month={}/', file_name[11:14], file_name[16:17]), '')
        || regexp_replace(file_name, '\.csv$', '.parquet') AS source_file,
    arrived_at,
    CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN text = lag(text) OVER (PARTITION BY folder, file_name, is_valid ORDER BY arrived_at)
            THEN 'unchanged'
        ELSE 'loaded'
    END AS outcome,
    CASE WHEN outcome <> 'loaded' THEN 0 WHEN is_csv THEN coalesce(records, 0) ELSE 1 END
        AS raw_rows,
    CASE WHEN outcome <> 'loaded' OR is_csv THEN raw_rows ELSE coalesce(
        json_array_length(document, if(folder = 'weather', '$.daily.time', '$.records')), 0
    )::BIGINT END AS staged_rows
FROM checked
LEFT JOIN record_counts USING (folder, file_name, arrived_at)
