-- Days, stores and products with several sales rows.
SELECT
    sale_date, store_id, product_id, count(*) AS row_count,
    count(DISTINCT (units_sold, unit_price_eur, is_promo)) AS version_count,
    count(DISTINCT (source_file, loaded_at)) AS load_count,
    if(version_count = 1, 'repeat', 'conflict') AS kind
FROM {{stg_pos_sales}}
WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY sale_date, store_id, product_id
HAVING count(*) > 1
