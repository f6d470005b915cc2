-- Promotions, typed.
SELECT
    promo_id, product_id,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date > '0001'
        THEN try_cast(start_date AS DATE) END AS promo_start_date,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date > '0001'
        THEN try_cast(end_date AS DATE) END AS promo_end_date,
    CASE WHEN regexp_full_match(discount_pct, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(discount_pct) AS DECIMAL(5, 2)) END AS discount_pct,
    (promo_end_date - promo_start_date + 1)::INTEGER AS promo_duration_days,
    _source_file AS source_file, _loaded_at AS loaded_at
FROM raw_promotions
