-- Raw text that cannot be typed. `bound` is the least magnitude that overflows; dates have none.
WITH cells(table_name, column_name, bad_value, bound) AS (
    SELECT 'raw_products', 'unit_cost', unit_cost, 99999999.995 FROM raw_products
    UNION ALL
    SELECT 'raw_products', 'initial_list_price', initial_list_price, 99999999.995 FROM raw_products
    UNION ALL SELECT 'raw_stores', 'opened_date', opened_date, NULL FROM raw_stores
    UNION ALL
    SELECT 'raw_price_history', 'list_price', list_price, 99999999.995 FROM raw_price_history
    UNION ALL SELECT 'raw_price_history', 'valid_from', valid_from, NULL FROM raw_price_history
    UNION ALL SELECT 'raw_price_history', 'valid_to', valid_to, NULL FROM raw_price_history
    UNION ALL SELECT 'raw_promotions', 'discount_pct', discount_pct, 999.995 FROM raw_promotions
    UNION ALL SELECT 'raw_promotions', 'start_date', start_date, NULL FROM raw_promotions
    UNION ALL SELECT 'raw_promotions', 'end_date', end_date, NULL FROM raw_promotions
    UNION ALL SELECT 'raw_pos_sales', 'units_sold', units_sold, 9999999999.5 FROM raw_pos_sales
    UNION ALL SELECT 'raw_pos_sales', 'unit_price', unit_price, 99999999.995 FROM raw_pos_sales
    UNION ALL SELECT 'raw_pos_sales', 'promo_flag', promo_flag, 9.5 FROM raw_pos_sales
    UNION ALL SELECT 'raw_pos_sales', 'sale_date', sale_date, NULL FROM raw_pos_sales
), judged AS (
    SELECT *, CASE
        WHEN bound IS NULL THEN if(
            try_cast(bad_value AS DATE)::VARCHAR = bad_value AND length(bad_value) = 10,
            NULL, 'not_a_date')
        WHEN NOT regexp_full_match(bad_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN 'not_a_number'
        WHEN coalesce(abs(try_cast(bad_value AS DOUBLE)) >= bound, true) THEN 'overflow'
    END AS reason
    FROM cells
    WHERE bad_value IS NOT NULL
)
SELECT table_name, column_name, bad_value, reason, count(*) AS row_count
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
