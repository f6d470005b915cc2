-- The dated quotes, numbered within their month.
SELECT
    strftime(observed_at, 'competitor_prices_%Y_%m') AS export_name,
    row_number() OVER (
        PARTITION BY export_name ORDER BY competitor_name, observed_at, ean, competitor_price_eur
    ) AS record_no,
    'export' AS feed_source, competitor_name AS competitor, ean, competitor_price_eur AS price,
    observed_at
FROM {{stg_competitor_prices}}
WHERE observed_at IS NOT NULL
