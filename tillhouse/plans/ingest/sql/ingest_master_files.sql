-- The master files' rows in the raw zone.
SELECT
    'master/' || replace(file_name, '.csv', '.parquet') AS source_file,
    nullif(fields[list_position(names, 'product_id')], '') AS product_id,
    nullif(fields[list_position(names, 'ean')], '') AS ean,
    nullif(fields[list_position(names, 'product_name')], '') AS product_name,
    nullif(fields[list_position(names, 'category')], '') AS category,
    nullif(fields[list_position(names, 'brand')], '') AS brand,
    nullif(fields[list_position(names, 'unit_size')], '') AS unit_size,
    nullif(fields[list_position(names, 'unit_cost')], '') AS unit_cost,
    nullif(fields[list_position(names, 'initial_list_price')], '') AS initial_list_price,
    nullif(fields[list_position(names, 'store_id')], '') AS store_id,
    nullif(fields[list_position(names, 'store_name')], '') AS store_name,
    nullif(fields[list_position(names, 'city')], '') AS city,
    nullif(fields[list_position(names, 'region')], '') AS region,
    nullif(fields[list_position(names, 'store_format')], '') AS store_format,
    nullif(fields[list_position(names, 'opened_date')], '') AS opened_date,
    nullif(fields[list_position(names, 'list_price')], '') AS list_price,
    nullif(fields[list_position(names, 'valid_from')], '') AS valid_from,
    nullif(fields[list_position(names, 'valid_to')], '') AS valid_to,
    nullif(fields[list_position(names, 'promo_id')], '') AS promo_id,
    nullif(fields[list_position(names, 'start_date')], '') AS start_date,
    nullif(fields[list_position(names, 'end_date')], '') AS end_date,
    nullif(fields[list_position(names, 'discount_pct')], '') AS discount_pct
FROM {{csv_records}}
WHERE folder = 'master' AND is_latest
    AND regexp_full_match(file_name, '(products|stores|price_history|promotions)(_\d+)?\.csv')
