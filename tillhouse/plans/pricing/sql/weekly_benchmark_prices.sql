-- Monday list prices of quoted products, times each competitor's bias.
WITH biased AS (
    SELECT
        competitor, product_id, price_date AS observed_at, ean,
        try_cast(round_even(list_price_eur::DOUBLE * bias::DOUBLE * 100, 0) / 100 AS DECIMAL(10, 2))
            AS price
    FROM {{daily_list_price}}
    JOIN {{upsert_products}} USING (product_id)
    CROSS JOIN (VALUES ('discounter', 0.97), ('premium', 1.02)) AS competitors(competitor, bias)
    WHERE isodow(price_date) = 1 AND ean IN (SELECT ean FROM {{stg_competitor_prices}})
)
SELECT * EXCLUDE (price), if(price < 0.29, 0.29, price) AS benchmark_price_eur FROM biased
