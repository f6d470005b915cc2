-- Log units on log relative price (x) and promotion (z) per category, by Cramer's rule.
WITH observations AS (
    SELECT
        category, ln(units_sold) AS y, ln(unit_price_eur::DOUBLE / initial_list_price_eur) AS x,
        is_promo::DOUBLE AS z
    FROM {{stg_pos_sales}}
    JOIN {{upsert_products}} USING (product_id)
    JOIN {{category_profiles}} USING (category)
    WHERE units_sold > 0 AND unit_price_eur > 0 AND initial_list_price_eur > 0
        AND is_promo IS NOT NULL
), fits AS (
    SELECT
        category,
        var_pop(x) AS xx, var_pop(z) AS zz, covar_pop(x, z) AS xz,
        CASE WHEN xx > 1e-24 AND zz > 1e-24 AND xx * zz - xz * xz > 1e-11 * xx * zz
            THEN xx * zz - xz * xz END AS determinant,
        (covar_pop(x, y) * zz - covar_pop(z, y) * xz) / determinant AS b,
        (covar_pop(z, y) * xx - covar_pop(x, y) * xz) / determinant AS c,
        avg(y) - b * avg(x) - c * avg(z) AS a
    FROM observations
    GROUP BY category
), errors AS (
    SELECT
        category, a, b, c, count(*) AS observation_count,
        sqrt(avg(pow(y - a - b * x - c * z, 2))) AS error
    FROM observations JOIN fits USING (category)
    GROUP BY category, a, b, c
)
SELECT
    category, observation_count, exp(a) AS base_units, if(abs(b) < 1e-9, 0, b) AS elasticity,
    exp(c) AS promo_lift, if(error < 1e-9, 0, error) AS rmse
FROM errors
