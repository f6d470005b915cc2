-- Expected units of every product and day in a standard store.
SELECT
    product_id, day AS demand_date,
    CASE WHEN shelf_price_eur IS NOT NULL AND initial_list_price_eur > 0
        THEN base_units * (1 + summer_amp * summer + winter_amp * winter) * weekday_factor
            * pow(greatest(shelf_price_eur, 0.01)::DOUBLE / initial_list_price_eur, elasticity)
            * if(on_promo, 1.25, 1)
    END AS expected_units
FROM {{daily_shelf_price}}
JOIN {{span_days}} ON day = price_date
JOIN {{upsert_products}} USING (product_id)
LEFT JOIN {{category_profiles}} USING (category)
