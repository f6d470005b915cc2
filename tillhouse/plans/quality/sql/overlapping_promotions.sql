-- Pairs of a product's promotions that share a day.
WITH runs AS (
    SELECT * FROM {{stg_promotions}}
    WHERE promo_id IS NOT NULL AND promo_start_date <= promo_end_date
    QUALIFY row_number() OVER (
        PARTITION BY promo_id, product_id
        ORDER BY loaded_at DESC, promo_start_date DESC, promo_end_date DESC
    ) = 1
)
SELECT
    product_id, a.promo_id AS first_promo_id, b.promo_id AS second_promo_id,
    greatest(a.promo_start_date, b.promo_start_date) AS overlap_from,
    least(a.promo_end_date, b.promo_end_date) AS overlap_to,
    (overlap_to - overlap_from + 1)::INTEGER AS overlap_days
FROM runs AS a JOIN runs AS b USING (product_id)
WHERE (length(a.promo_id), a.promo_id) < (length(b.promo_id), b.promo_id)
    AND overlap_from <= overlap_to
