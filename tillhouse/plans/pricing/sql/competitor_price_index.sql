-- The weekly geometric mean of our price over each competitor's.
SELECT
    competitor_name, category, date_trunc('week', observed_at)::DATE AS week_start,
    count(*) AS quote_count,
    count(*) FILTER (gap_eur > 0) AS dearer_count,
    count(*) FILTER (gap_eur < 0) AS cheaper_count,
    100 * geomean(price_ratio) AS price_index
FROM {{competitor_price_gap}}
JOIN {{upsert_products}} USING (product_id)
WHERE shelf_price_eur > 0 AND category IS NOT NULL
GROUP BY competitor_name, category, week_start
