-- The winning period's price for every product and day.
SELECT products.product_id, day AS price_date, list_price_eur
FROM (SELECT DISTINCT product_id FROM raw_products WHERE product_id IS NOT NULL) AS products
CROSS JOIN {{span_days}}
LEFT JOIN {{stg_price_history}} AS periods ON periods.product_id = products.product_id
    AND day BETWEEN valid_from AND valid_to AND list_price_eur IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY products.product_id, day
    ORDER BY valid_from DESC, loaded_at DESC, list_price_eur DESC
) = 1
