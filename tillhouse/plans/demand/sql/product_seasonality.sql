-- The seasonal multiplier of every product and day.
SELECT
    product_id, day AS demand_date, 1 + summer_amp * summer + winter_amp * winter AS season_factor
FROM {{upsert_products}}
LEFT JOIN {{category_profiles}} USING (category)
CROSS JOIN {{span_days}}
