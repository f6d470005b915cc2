-- The winning promotion for every promoted product and day.
SELECT product_id, day AS promo_date, promo_id, discount_pct
FROM {{stg_promotions}}
JOIN {{span_days}} ON day BETWEEN promo_start_date AND promo_end_date
WHERE product_id IS NOT NULL AND discount_pct IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, day
    ORDER BY length(promo_id) DESC, promo_id DESC, loaded_at DESC, discount_pct DESC
) = 1
