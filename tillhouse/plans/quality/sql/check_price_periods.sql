-- How each product's periods cover the trading span, counted day by day.
WITH ids AS (
    SELECT product_id FROM raw_products UNION SELECT product_id FROM raw_price_history
), periods AS (
    SELECT DISTINCT
        product_id, list_price_eur, valid_from, valid_to,
        list_price_eur IS NULL OR coalesce(valid_from > valid_to, true) AS broken
    FROM {{stg_price_history}}
), counts AS (
    SELECT
        product_id, count(broken) AS period_count, count(*) FILTER (broken) AS broken_periods,
        count(*) FILTER (NOT broken AND valid_to = DATE '9999-12-31') AS open_periods
    FROM ids LEFT JOIN periods USING (product_id)
    GROUP BY ALL
), depths AS (
    SELECT ids.product_id, day, count(broken) AS depth
    FROM ids
    CROSS JOIN {{span_days}}
    LEFT JOIN periods ON periods.product_id = ids.product_id AND NOT broken
        AND day BETWEEN valid_from AND valid_to
    GROUP BY ALL
), coverage AS (
    SELECT
        product_id, count(*) FILTER (depth = 0) AS gap_days,
        count(*) FILTER (depth > 1) AS overlap_days
    FROM depths
    GROUP BY ALL
)
SELECT *, open_periods = 1 AND broken_periods = 0 AND gap_days = 0 AND overlap_days = 0 AS is_sound
FROM counts JOIN coverage USING (product_id)
