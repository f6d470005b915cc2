-- Products and quotes per barcode.
WITH carried AS (
    SELECT ean, count(*) AS products FROM {{upsert_products}} GROUP BY ean
), quoted AS (
    SELECT
        ean, count(*) AS quotes, count(DISTINCT competitor_name) AS competitors,
        max(observed_at) AS last_observed_at
    FROM {{stg_competitor_prices}}
    GROUP BY ean
)
SELECT
    ean,
    CASE WHEN products IS NULL THEN 'unknown' WHEN quotes IS NULL THEN 'unquoted'
        WHEN products > 1 THEN 'ambiguous' ELSE 'matched' END AS status,
    coalesce(products, 0) AS product_count, coalesce(quotes, 0) AS quote_count,
    coalesce(competitors, 0) AS competitor_count, last_observed_at
FROM carried FULL JOIN quoted USING (ean)
WHERE ean IS NOT NULL
