-- The master rows without lineage; empty text comes back as null.
SELECT nullif(COLUMNS(* EXCLUDE (_source_file, _loaded_at)), '') AS "\0"
FROM (
    SELECT 'products' AS feed, * FROM raw_products
    UNION ALL BY NAME SELECT 'stores' AS feed, * FROM raw_stores
    UNION ALL BY NAME SELECT 'price_history' AS feed, * FROM raw_price_history
    UNION ALL BY NAME SELECT 'promotions' AS feed, * FROM raw_promotions
)
