-- The current row of each product.
SELECT * FROM {{stg_products}}
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY loaded_at DESC, ean DESC, product_name DESC, category DESC, brand DESC, unit_size DESC,
        unit_cost_eur DESC, initial_list_price_eur DESC, source_file DESC
) = 1
