-- The latest and second-latest quote per competitor and barcode.
SELECT
    competitor_name, ean, observed_at, competitor_price_eur AS price_eur,
    lag(observed_at) OVER by_day AS previous_observed_at,
    lag(competitor_price_eur) OVER by_day AS previous_price_eur,
    price_eur - previous_price_eur AS change_eur
FROM {{usable_quotes}}
WINDOW by_day AS (PARTITION BY competitor_name, ean ORDER BY observed_at)
QUALIFY lead(observed_at) OVER by_day IS NULL
