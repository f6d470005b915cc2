-- The product master, typed.
SELECT
    product_id, ean, product_name, category, brand, unit_size,
    CASE WHEN regexp_full_match(unit_cost, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(unit_cost) AS DECIMAL(10, 2)) END AS unit_cost_eur,
    CASE WHEN regexp_full_match(initial_list_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(initial_list_price) AS DECIMAL(10, 2)) END AS initial_list_price_eur,
    _source_file AS source_file, _loaded_at AS loaded_at
FROM raw_products
