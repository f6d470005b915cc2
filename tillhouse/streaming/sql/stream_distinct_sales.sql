-- Each distinct sale with a full key, once.
SELECT DISTINCT * EXCLUDE (source_file, loaded_at)
FROM {{stg_pos_sales}}
WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
