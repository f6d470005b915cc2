-- The sales files' rows in the raw zone.
SELECT
    file_name[11:14] AS year, file_name[16:17] AS month,
    'sales/year=' || year || '/month=' || month || '/' || replace(file_name, '.csv', '.parquet')
        AS source_file,
    sale_date, store_id, product_id, units_sold, unit_price, promo_flag
FROM {{delivered_sales}}
WHERE is_latest
