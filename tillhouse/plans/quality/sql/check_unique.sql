-- Values that occur more than once in a column declared unique.
SELECT model, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'stg_products', 'product_id', product_id FROM {{stg_products}}
    UNION ALL SELECT 'stg_products', 'ean', ean FROM {{stg_products}}
    UNION ALL SELECT 'stg_stores', 'store_id', store_id FROM {{stg_stores}}
    UNION ALL SELECT 'stg_promotions', 'promo_id', promo_id FROM {{stg_promotions}}
    UNION ALL SELECT 'stg_weather', 'weather_date', weather_date::VARCHAR FROM {{stg_weather}}
) AS tested(model, column_name, bad_value)
WHERE bad_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
