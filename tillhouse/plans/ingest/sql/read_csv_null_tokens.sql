-- Sales lines of exactly six fields, bound by position.
WITH split AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || ',', '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1),
        lambda field: nullif(nullif(
            replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"', ''),
        ''), 'NULL')
    ) AS fields
    FROM {{latest_lines}}
    WHERE folder = 'sales' AND file_name LIKE '%.csv' AND line_no > 1
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*")?([^",][^,]*)?,){6}')
)
SELECT
    file_name, fields[1] AS sale_date, fields[2] AS store_id, fields[3] AS product_id,
    fields[4] AS units_sold, fields[5] AS unit_price, fields[6] AS promo_flag
FROM split
