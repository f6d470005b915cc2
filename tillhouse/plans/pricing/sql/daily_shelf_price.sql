-- The list price less any discount, for every product and day.
SELECT
    prices.product_id, price_date, list_price_eur, promo_date IS NOT NULL AS on_promo,
    coalesce(promoted.discount_pct, 0)::DECIMAL(5, 2) AS discount_pct,
    try_cast(round_even(
        list_price_eur::DOUBLE * (1 - coalesce(promoted.discount_pct, 0)::DOUBLE / 100) * 100, 0
    ) / 100 AS DECIMAL(10, 2)) AS shelf_price_eur
FROM {{daily_list_price}} AS prices
LEFT JOIN {{daily_promotions}} AS promoted
    ON promoted.product_id = prices.product_id AND promo_date = price_date
