-- Sales, typed, with revenue.
WITH typed AS (
    SELECT
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date > '0001'
            THEN try_cast(sale_date AS DATE) END AS sale_date,
        store_id, product_id,
        CASE WHEN regexp_full_match(units_sold, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(units_sold) AS DECIMAL(10, 0)) END AS units_sold,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(unit_price) AS DECIMAL(10, 2)) END AS unit_price_eur,
        CASE WHEN regexp_full_match(promo_flag, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(promo_flag) AS DECIMAL(1, 0)) END = 1 AS is_promo,
        _source_file, _loaded_at
    FROM raw_pos_sales
)
SELECT
    sale_date, store_id, product_id, units_sold, unit_price_eur, is_promo,
    (units_sold::DECIMAL(19, 0) * unit_price_eur)::DECIMAL(21, 2) AS revenue_eur,
    _source_file AS source_file, _loaded_at AS loaded_at
FROM typed
