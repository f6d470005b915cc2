-- Ids without a master row.
SELECT model, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'stg_price_history', 'product_id', product_id
    FROM raw_price_history ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'stg_promotions', 'product_id', product_id
    FROM raw_promotions ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'stg_pos_sales', 'product_id', product_id
    FROM raw_pos_sales ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'stg_pos_sales', 'store_id', store_id
    FROM raw_pos_sales ANTI JOIN raw_stores USING (store_id)
) AS orphans(model, column_name, bad_value)
WHERE bad_value IS NOT NULL
GROUP BY ALL
