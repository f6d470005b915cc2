-- Rows per load by the first test that they fail.
WITH judged AS (
    SELECT source_file, loaded_at, CASE
        WHEN sale_date IS NULL OR store_id IS NULL OR product_id IS NULL OR revenue_eur IS NULL
            THEN 'incomplete'
        WHEN (store_id IN (SELECT store_id FROM raw_stores)) IS NOT TRUE THEN 'unknown_store'
        WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE
            THEN 'unknown_product'
        ELSE 'accepted'
    END AS verdict
    FROM {{stg_pos_sales}}
)
SELECT
    source_file, loaded_at, count(*) AS row_count,
    count(*) FILTER (verdict = 'incomplete') AS incomplete_rows,
    count(*) FILTER (verdict = 'unknown_store') AS unknown_store_rows,
    count(*) FILTER (verdict = 'unknown_product') AS unknown_product_rows,
    count(*) FILTER (verdict = 'accepted') AS accepted_rows
FROM judged
GROUP BY source_file, loaded_at
