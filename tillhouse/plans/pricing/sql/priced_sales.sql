-- Every staged sale with the list price, promotion and shelf price of its day.
WITH sales AS {{stg_pos_sales}},
sold AS (SELECT DISTINCT product_id, sale_date FROM sales),
prices AS (
    SELECT product_id, sale_date, list_price_eur
    FROM sold JOIN {{stg_price_history}} USING (product_id)
    WHERE sale_date BETWEEN valid_from AND valid_to AND list_price_eur IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, sale_date
        ORDER BY valid_from DESC, loaded_at DESC, list_price_eur DESC
    ) = 1
), discounts AS (
    SELECT product_id, sale_date, discount_pct AS discount
    FROM sold JOIN {{stg_promotions}} USING (product_id)
    WHERE sale_date BETWEEN promo_start_date AND promo_end_date AND discount_pct IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, sale_date
        ORDER BY length(promo_id) DESC, promo_id DESC, loaded_at DESC, discount_pct DESC
    ) = 1
)
SELECT
    sales.*, list_price_eur, discount IS NOT NULL AS on_promo,
    coalesce(discount, 0)::DECIMAL(5, 2) AS discount_pct,
    try_cast(round_even(list_price_eur::DOUBLE * (1 - discount_pct::DOUBLE / 100) * 100, 0) / 100
        AS DECIMAL(10, 2)) AS shelf_price_eur
FROM sales
LEFT JOIN prices USING (product_id, sale_date)
LEFT JOIN discounts USING (product_id, sale_date)
