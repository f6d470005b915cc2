-- Weekday-adjusted daily units on the summer (x) and winter (z) curves, by Cramer's rule.
WITH sold AS (
    SELECT category, day, sum(units)::DOUBLE AS units
    FROM {{daily_product_units}} JOIN {{upsert_products}} USING (product_id)
    GROUP BY category, day
), observations AS (
    SELECT category, coalesce(units, 0) / weekday_factor AS y, summer AS x, winter AS z
    FROM {{span_days}}
    CROSS JOIN {{category_profiles}}
    LEFT JOIN sold USING (category, day)
    WHERE isodow(day) < 7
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
)
SELECT
    category, a AS base_level, if(a > 0, b / a, NULL) AS summer_amp,
    if(a > 0, c / a, NULL) AS winter_amp
FROM fits
