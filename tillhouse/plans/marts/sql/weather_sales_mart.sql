-- Daily category sales beside the day's weather.
WITH sold AS (
    SELECT sale_date AS day, category, sum(units_sold) AS units, sum(revenue_eur) AS revenue
    FROM {{upsert_pos_sales}} JOIN {{upsert_products}} USING (product_id)
    GROUP BY ALL
), weather AS (
    SELECT *, weather_date AS day FROM {{stg_weather}}
    QUALIFY row_number() OVER (
        PARTITION BY weather_date
        ORDER BY loaded_at DESC, temp_max_c DESC, temp_min_c DESC, precipitation_mm DESC
    ) = 1
)
SELECT
    day AS sale_date, category, coalesce(units, 0)::BIGINT AS units,
    coalesce(revenue, 0)::DECIMAL(31, 2) AS revenue_eur, temp_max_c, temp_min_c, precipitation_mm
FROM {{span_days}}
CROSS JOIN {{category_profiles}}
LEFT JOIN sold USING (day, category)
LEFT JOIN weather USING (day)
