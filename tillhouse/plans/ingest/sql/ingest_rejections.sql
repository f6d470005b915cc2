-- Stray files, malformed CSV lines and invalid documents among the latest deliveries.
WITH files AS (
    SELECT DISTINCT folder, file_name, regexp_full_match(file_name, pattern) AS is_well_named
    FROM landing_lines
    LEFT JOIN {{landed_names}} USING (folder)
), split AS (SELECT * FROM {{csv_lines}} WHERE is_latest)
SELECT
    folder, file_name, NULL AS line_text,
    if(is_well_named IS NULL, 'unexpected folder', 'unexpected file name') AS reason
FROM files
WHERE is_well_named IS NOT TRUE
UNION ALL
SELECT
    folder, file_name, line.line_text,
    if(line.fields IS NULL, 'unclosed quote', 'wrong field count')
FROM split AS line
JOIN split AS header USING (folder, file_name)
JOIN files USING (folder, file_name)
WHERE is_well_named AND header.line_no = 1 AND line.line_no > 1 AND line.line_text <> ''
    AND (len(line.fields) = len(header.fields)) IS NOT TRUE
UNION ALL
SELECT folder, source_file[length(folder) + 2:], NULL, 'invalid JSON'
FROM {{landed_documents}}
WHERE document IS NULL
