-- One count per raw table.
SELECT upper(name) AS table_name, row_count
FROM (
    SELECT
        (SELECT count(*) FROM raw_products) AS raw_products,
        (SELECT count(*) FROM raw_stores) AS raw_stores,
        (SELECT count(*) FROM raw_price_history) AS raw_price_history,
        (SELECT count(*) FROM raw_promotions) AS raw_promotions,
        (SELECT count(*) FROM raw_pos_sales) AS raw_pos_sales,
        (SELECT count(*) FROM raw_competitor_prices) AS raw_competitor_prices,
        (SELECT count(*) FROM raw_weather) AS raw_weather
) UNPIVOT (row_count FOR name IN (COLUMNS(*)))
