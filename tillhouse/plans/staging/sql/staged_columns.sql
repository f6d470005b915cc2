-- Each staging model's columns in order, with its rows and how many of them fill the column.
WITH counts(model, row_count, filled) AS (
    SELECT 'stg_products', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_products}})
    UNION ALL
    SELECT 'stg_stores', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_stores}})
    UNION ALL
    SELECT 'stg_price_history', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_price_history}})
    UNION ALL
    SELECT 'stg_promotions', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_promotions}})
    UNION ALL
    SELECT 'stg_pos_sales', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_pos_sales}})
    UNION ALL
    SELECT 'stg_competitor_prices', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_competitor_prices}})
    UNION ALL
    SELECT 'stg_weather', total, to_json(struct_pack(*COLUMNS(* EXCLUDE (total))))
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{stg_weather}})
)
SELECT
    model, unnest(json_keys(filled)) AS column_name,
    generate_subscripts(json_keys(filled), 1)::INTEGER AS column_no,
    row_count, unnest(filled ->> '$.*')::BIGINT AS filled_count
FROM counts
