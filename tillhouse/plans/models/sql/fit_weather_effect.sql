-- Log units on temperature (x) and rain (z), all relative to their month's mean.
WITH days AS (
    SELECT *, ln(units / weekday_factor::DOUBLE) AS level
    FROM {{weather_sales_mart}} JOIN {{span_days}} ON day = sale_date
    WHERE isodow(day) < 7 AND units > 0 AND temp_max_c IS NOT NULL AND precipitation_mm IS NOT NULL
), observations AS (
    SELECT
        category, level - avg(level) OVER month AS y,
        temp_max_c - avg(temp_max_c) OVER month AS x,
        precipitation_mm - avg(precipitation_mm) OVER month AS z
    FROM days
    WINDOW month AS (PARTITION BY category, date_trunc('month', day))
), fits AS (
    SELECT
        category, count(*) AS day_count,
        var_pop(x) AS xx, var_pop(z) AS zz, covar_pop(x, z) AS xz,
        CASE WHEN xx > 1e-24 AND zz > 1e-24 AND xx * zz - xz * xz > 1e-11 * xx * zz
            THEN xx * zz - xz * xz END AS determinant,
        (covar_pop(x, y) * zz - covar_pop(z, y) * xz) / determinant AS b,
        (covar_pop(z, y) * xx - covar_pop(x, y) * xz) / determinant AS c
    FROM observations
    GROUP BY category
)
SELECT category, day_count, exp(b) AS lift_per_degree, exp(c) AS lift_per_mm FROM fits
