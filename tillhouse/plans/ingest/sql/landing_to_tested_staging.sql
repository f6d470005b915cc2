-- The data tests on the landed files, with each model's row counts.
WITH masters AS {{loaded_master_rows}},
landed_json AS {{loaded_documents}},
raw_pos_sales AS {{loaded_sales_rows}},
raw_products AS (SELECT * FROM masters WHERE _source_file LIKE 'master/products%'),
raw_stores AS (SELECT * FROM masters WHERE _source_file LIKE 'master/stores%'),
raw_price_history AS (SELECT * FROM masters WHERE _source_file LIKE 'master/price_history%'),
raw_promotions AS (SELECT * FROM masters WHERE _source_file LIKE 'master/promotions%'),
raw_competitor_prices AS (SELECT * FROM landed_json WHERE folder = 'competitor'),
raw_weather AS (SELECT * FROM landed_json WHERE folder = 'weather')
SELECT tests.*, raw.row_count AS raw_rows, staged.row_count AS model_rows
FROM {{run_data_tests}} AS tests
JOIN {{table_row_counts}} AS raw ON lower(raw.table_name[5:]) = tests.model[5:]
JOIN {{staged_columns}} AS staged ON staged.model = tests.model AND staged.column_no = 1
