-- Days without exactly one complete weather row, or outside the span.
WITH observed AS (
    SELECT
        weather_date, count(*) AS copies,
        count(DISTINCT (temp_max_c, temp_min_c, precipitation_mm)) AS versions,
        bool_or(temp_max_c IS NULL OR temp_min_c IS NULL OR precipitation_mm IS NULL) AS incomplete
    FROM {{stg_weather}}
    WHERE weather_date IS NOT NULL
    GROUP BY weather_date
)
SELECT
    coalesce(observed.weather_date, day) AS weather_date,
    CASE WHEN copies IS NULL THEN 'missing' WHEN day IS NULL THEN 'outside_span'
        WHEN versions > 1 THEN 'conflicting' WHEN copies > 1 THEN 'repeated'
        WHEN incomplete THEN 'incomplete' END AS problem,
    coalesce(copies, 0) AS row_count
FROM observed FULL JOIN {{span_days}} ON day = observed.weather_date
WHERE problem IS NOT NULL
