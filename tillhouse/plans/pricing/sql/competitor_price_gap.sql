-- Each usable quote against our shelf price of its day.
SELECT
    competitor_name, products.product_id, observed_at, ean, competitor_price_eur, shelf_price_eur,
    shelf_price_eur - competitor_price_eur AS gap_eur,
    shelf_price_eur::DOUBLE / competitor_price_eur::DOUBLE AS price_ratio
FROM {{usable_quotes}}
JOIN {{upsert_products}} AS products USING (ean)
LEFT JOIN {{daily_shelf_price}} AS shelf
    ON shelf.product_id = products.product_id AND price_date = observed_at
