-- Log units on log price per product, both taken relative to their store's mean.
WITH centred AS (
    SELECT
        product_id, store_id,
        ln(units_sold) - avg(ln(units_sold)) OVER store AS y,
        ln(unit_price_eur) - avg(ln(unit_price_eur)) OVER store AS x,
        unit_price_eur > min(unit_price_eur) OVER store AS varies
    FROM {{stg_pos_sales}}
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND units_sold > 0
        AND unit_price_eur > 0 AND NOT is_promo
    WINDOW store AS (PARTITION BY product_id, store_id)
), fits AS (
    SELECT
        product_id, count(*) AS observation_count, count(DISTINCT store_id) AS store_count,
        CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS slope
    FROM centred
    GROUP BY product_id
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS elasticity
FROM fits
WHERE observation_count >= 30
