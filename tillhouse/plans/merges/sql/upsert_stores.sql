-- The current row of each store.
SELECT * FROM {{stg_stores}}
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY loaded_at DESC, store_name DESC, city DESC, region DESC, store_format DESC,
        opened_date DESC, source_file DESC
) = 1
