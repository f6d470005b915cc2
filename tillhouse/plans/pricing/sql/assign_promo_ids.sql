-- The distinct promotions, numbered in calendar order.
SELECT
    printf('PR%05d', row_number() OVER (
        ORDER BY promo_start_date, product_id, promo_end_date, discount_pct
    )) AS new_promo_id,
    promo_start_date, product_id, promo_end_date, discount_pct, count(*) AS source_rows
FROM {{stg_promotions}}
WHERE promo_duration_days IS NOT NULL AND product_id IS NOT NULL AND discount_pct IS NOT NULL
GROUP BY promo_start_date, product_id, promo_end_date, discount_pct
