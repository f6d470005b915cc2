-- How each loaded file fills each business column of its raw table.
WITH masters AS {{loaded_master_rows}},
loaded AS (
    SELECT 'RAW_PRODUCTS' AS table_name, _source_file, to_json(struct_pack(
        product_id, ean, product_name, category, brand, unit_size, unit_cost, initial_list_price
    )) AS row
    FROM masters WHERE _source_file LIKE 'master/products%'
    UNION ALL
    SELECT 'RAW_STORES', _source_file,
        to_json(struct_pack(store_id, store_name, city, region, store_format, opened_date))
    FROM masters WHERE _source_file LIKE 'master/stores%'
    UNION ALL
    SELECT 'RAW_PRICE_HISTORY', _source_file,
        to_json(struct_pack(product_id, list_price, valid_from, valid_to))
    FROM masters WHERE _source_file LIKE 'master/price_history%'
    UNION ALL
    SELECT 'RAW_PROMOTIONS', _source_file,
        to_json(struct_pack(promo_id, product_id, start_date, end_date, discount_pct))
    FROM masters WHERE _source_file LIKE 'master/promotions%'
    UNION ALL
    SELECT 'RAW_POS_SALES', _source_file,
        to_json(struct_pack(sale_date, store_id, product_id, units_sold, unit_price, promo_flag))
    FROM {{loaded_sales_rows}}
    UNION ALL
    SELECT if(folder = 'weather', 'RAW_WEATHER', 'RAW_COMPETITOR_PRICES'), _source_file,
        to_json(struct_pack(raw_json))
    FROM {{loaded_documents}}
), cells AS (
    SELECT
        table_name, _source_file AS source_file, unnest(json_keys(row)) AS column_name,
        unnest(row ->> '$.*') AS value
    FROM loaded
)
SELECT table_name, source_file, column_name, count(*) AS row_count, count(value) AS filled_count
FROM cells
GROUP BY ALL
