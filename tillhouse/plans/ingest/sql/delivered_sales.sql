-- The accepted lines of every delivery of a well-named sales file.
SELECT
    file_name, is_earliest, is_latest,
    nullif(fields[list_position(names, 'sale_date')], '') AS sale_date,
    nullif(fields[list_position(names, 'store_id')], '') AS store_id,
    nullif(fields[list_position(names, 'product_id')], '') AS product_id,
    nullif(fields[list_position(names, 'units_sold')], '') AS units_sold,
    nullif(fields[list_position(names, 'unit_price')], '') AS unit_price,
    nullif(fields[list_position(names, 'promo_flag')], '') AS promo_flag
FROM {{csv_records}}
WHERE folder = 'sales'
    AND regexp_full_match(file_name, 'pos_sales_\d{4}_(0[1-9]|1[0-2])(_\d+)?\.csv')
