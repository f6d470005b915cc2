-- One typed row per element of each valid document's records.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS document
    FROM raw_competitor_prices
), records AS (
    SELECT
        unnest(document -> '$.records[*]') AS record, document ->> '$.source' AS feed_source,
        _source_file, _loaded_at
    FROM documents
), fields AS (
    SELECT *, record ->> '$.price' AS price, record ->> '$.observed_at' AS observed FROM records
)
SELECT
    record ->> '$.competitor' AS competitor_name,
    record ->> '$.ean' AS ean,
    CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(price) AS DECIMAL(10, 2)) END AS competitor_price_eur,
    CASE WHEN regexp_full_match(observed, '\d{4}-\d\d-\d\d') AND observed > '0001'
        THEN try_cast(observed AS DATE) END AS observed_at,
    feed_source, _source_file AS source_file, _loaded_at AS loaded_at
FROM fields
