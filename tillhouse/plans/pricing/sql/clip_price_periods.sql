-- Price periods clamped to the trading span.
SELECT
    product_id, list_price_eur, valid_from, valid_to,
    greatest(valid_from, DATE '2024-07-01') AS clipped_from,
    least(valid_to, DATE '2026-06-30') AS clipped_to,
    (clipped_to - clipped_from + 1)::INTEGER AS day_count
FROM {{stg_price_history}}
WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND day_count > 0
