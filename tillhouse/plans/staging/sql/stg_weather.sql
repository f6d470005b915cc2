-- One typed row per element of each valid document's daily.time.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END -> '$.daily' AS daily
    FROM raw_weather
), series AS (
    SELECT
        daily ->> '$.time[*]' AS days, daily ->> '$.temperature_2m_max[*]' AS highs,
        daily ->> '$.temperature_2m_min[*]' AS lows, daily ->> '$.precipitation_sum[*]' AS rains,
        _source_file, _loaded_at
    FROM documents
), readings AS (
    SELECT
        days[i] AS day, highs[i] AS high, lows[i] AS low, rains[i] AS rain, _source_file, _loaded_at
    FROM (SELECT *, generate_subscripts(days, 1) AS i FROM series)
)
SELECT
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day > '0001'
        THEN try_cast(day AS DATE) END AS weather_date,
    CASE WHEN regexp_full_match(high, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(high) AS DECIMAL(5, 1)) END AS temp_max_c,
    CASE WHEN regexp_full_match(low, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(low) AS DECIMAL(5, 1)) END AS temp_min_c,
    CASE WHEN regexp_full_match(rain, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(rain) AS DECIMAL(5, 1)) END AS precipitation_mm,
    _source_file AS source_file, _loaded_at AS loaded_at
FROM readings
