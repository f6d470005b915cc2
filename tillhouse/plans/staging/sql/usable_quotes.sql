-- One positive quote per competitor, barcode and day.
SELECT * FROM {{stg_competitor_prices}}
WHERE competitor_name IS NOT NULL AND ean IS NOT NULL AND observed_at IS NOT NULL
    AND competitor_price_eur > 0
QUALIFY row_number() OVER (
    PARTITION BY competitor_name, ean, observed_at ORDER BY loaded_at DESC, competitor_price_eur
) = 1
