-- The store master, typed.
SELECT
    store_id, store_name, city, region, store_format,
    CASE WHEN regexp_full_match(opened_date, '\d{4}-\d\d-\d\d') AND opened_date > '0001'
        THEN try_cast(opened_date AS DATE) END AS opened_date,
    _source_file AS source_file, _loaded_at AS loaded_at
FROM raw_stores
