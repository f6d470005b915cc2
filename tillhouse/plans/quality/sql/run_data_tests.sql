-- Every declared test with its number of failures.
WITH suite(model, test_name, columns) AS (
    VALUES
        ('stg_products', 'unique', ['product_id', 'ean']),
        ('stg_products', 'not_null', ['product_id', 'ean', 'category', 'unit_cost_eur']),
        ('stg_products', 'accepted_values', ['category']),
        ('stg_stores', 'unique', ['store_id']),
        ('stg_stores', 'not_null', ['store_id']),
        ('stg_stores', 'accepted_values', ['region', 'store_format']),
        ('stg_price_history', 'not_null', ['product_id', 'list_price_eur', 'valid_from']),
        ('stg_price_history', 'relationships', ['product_id']),
        ('stg_promotions', 'unique', ['promo_id']),
        ('stg_promotions', 'not_null', ['promo_id', 'product_id', 'discount_pct']),
        ('stg_promotions', 'accepted_values', ['discount_pct']),
        ('stg_promotions', 'relationships', ['product_id']),
        ('stg_pos_sales', 'not_null',
            ['sale_date', 'store_id', 'product_id', 'units_sold', 'revenue_eur']),
        ('stg_pos_sales', 'relationships', ['store_id', 'product_id']),
        ('stg_competitor_prices', 'not_null', ['ean', 'competitor_price_eur', 'observed_at']),
        ('stg_weather', 'unique', ['weather_date']),
        ('stg_weather', 'not_null', ['weather_date', 'temp_max_c'])
), found(model, column_name, test_name, weight) AS (
    SELECT model, column_name, 'unique', 1 FROM {{check_unique}}
    UNION ALL SELECT model, column_name, 'not_null', null_rows FROM {{check_not_null}}
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM {{check_accepted_values}}
    UNION ALL SELECT model, column_name, 'relationships', row_count FROM {{check_relationships}}
)
SELECT
    model, column_name, test_name, coalesce(sum(weight), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM (SELECT model, test_name, unnest(columns) AS column_name FROM suite)
LEFT JOIN found USING (model, column_name, test_name)
GROUP BY model, column_name, test_name
