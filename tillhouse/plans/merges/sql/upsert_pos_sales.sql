-- The current row of each day, store and product.
SELECT * FROM {{stg_pos_sales}}
WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_date, store_id, product_id
    ORDER BY loaded_at DESC, units_sold DESC, unit_price_eur DESC, is_promo DESC, source_file DESC
) = 1
