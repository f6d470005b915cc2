-- List price periods, typed.
SELECT
    product_id,
    CASE WHEN regexp_full_match(list_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(list_price) AS DECIMAL(10, 2)) END AS list_price_eur,
    CASE WHEN regexp_full_match(raw.valid_from, '\d{4}-\d\d-\d\d') AND raw.valid_from > '0001'
        THEN try_cast(raw.valid_from AS DATE) END AS valid_from,
    CASE WHEN regexp_full_match(raw.valid_to, '\d{4}-\d\d-\d\d') AND raw.valid_to > '0001'
        THEN try_cast(raw.valid_to AS DATE) END AS valid_to,
    CASE WHEN regexp_full_match(raw.valid_to, '\d{4}-\d\d-\d\d') AND raw.valid_to > '0001'
        THEN try_cast(raw.valid_to AS DATE) END = DATE '9999-12-31' AS is_current,
    _source_file AS source_file, _loaded_at AS loaded_at
FROM raw_price_history AS raw
