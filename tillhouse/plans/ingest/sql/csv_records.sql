-- The well-formed CSV lines of every delivery, as fields beside their header's lower-case names.
WITH split AS {{csv_lines}}
SELECT
    folder, file_name, arrived_at, line.is_earliest, line.is_latest, line.fields,
    list_transform(header.fields, lambda name: lower(name)) AS names
FROM split AS line
JOIN split AS header USING (folder, file_name, arrived_at)
WHERE header.line_no = 1 AND line.line_no > 1 AND line.line_text <> ''
    AND len(line.fields) = len(header.fields)
