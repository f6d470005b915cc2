-- Nulls per file in the columns declared not null.
WITH tested(model, source_file, row) AS (
    SELECT 'stg_products', source_file,
        to_json(struct_pack(product_id, ean, category, unit_cost_eur))
    FROM {{stg_products}}
    UNION ALL
    SELECT 'stg_stores', source_file, to_json(struct_pack(store_id)) FROM {{stg_stores}}
    UNION ALL
    SELECT 'stg_price_history', source_file,
        to_json(struct_pack(product_id, list_price_eur, valid_from))
    FROM {{stg_price_history}}
    UNION ALL
    SELECT 'stg_promotions', source_file, to_json(struct_pack(promo_id, product_id, discount_pct))
    FROM {{stg_promotions}}
    UNION ALL
    SELECT 'stg_pos_sales', source_file,
        to_json(struct_pack(sale_date, store_id, product_id, units_sold, revenue_eur))
    FROM {{stg_pos_sales}}
    UNION ALL
    SELECT 'stg_competitor_prices', source_file,
        to_json(struct_pack(ean, competitor_price_eur, observed_at))
    FROM {{stg_competitor_prices}}
    UNION ALL
    SELECT 'stg_weather', source_file, to_json(struct_pack(weather_date, temp_max_c))
    FROM {{stg_weather}}
), cells AS (
    SELECT model, source_file, unnest(json_keys(row)) AS column_name, unnest(row ->> '$.*') AS value
    FROM tested
)
SELECT model, column_name, source_file, count(*) - count(value) AS null_rows, count(*) AS file_rows
FROM cells
GROUP BY ALL
HAVING null_rows > 0
