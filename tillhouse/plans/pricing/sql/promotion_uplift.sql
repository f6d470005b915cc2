-- Each promotion's daily units over those of the free days in the four weeks before it.
WITH promoted AS (SELECT product_id, promo_id, promo_date AS day FROM {{daily_promotions}}),
sold AS {{daily_product_units}},
during AS (
    SELECT
        product_id, promo_id, min(day) AS first_day,
        count(*) FILTER (isodow(day) < 7) AS days, sum(units) FILTER (isodow(day) < 7) AS units
    FROM promoted LEFT JOIN sold USING (product_id, day)
    WHERE promo_id IS NOT NULL
    GROUP BY product_id, promo_id
), baseline AS (
    SELECT product_id, promo_id, count(*) AS days, sum(sold.units) AS units
    FROM during
    JOIN {{span_days}} ON day BETWEEN first_day - 28 AND first_day - 1 AND isodow(day) < 7
    ANTI JOIN promoted USING (product_id, day)
    LEFT JOIN sold USING (product_id, day)
    GROUP BY product_id, promo_id
)
SELECT
    product_id, promo_id, first_day, during.days::INTEGER AS promo_days,
    coalesce(baseline.days, 0)::INTEGER AS baseline_days,
    coalesce(during.units, 0)::BIGINT AS promo_units,
    coalesce(baseline.units, 0)::BIGINT AS baseline_units,
    CASE WHEN promo_days > 0 AND baseline_units > 0
        THEN (promo_units / promo_days) / (baseline_units / baseline_days) END AS uplift
FROM during LEFT JOIN baseline USING (product_id, promo_id)
