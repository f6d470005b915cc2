-- Units in the four weeks before and after each list price change.
WITH changes AS (
    SELECT
        product_id, price_date AS change_date,
        lag(list_price_eur) OVER (PARTITION BY product_id ORDER BY price_date) AS old_price_eur,
        list_price_eur AS new_price_eur
    FROM {{daily_list_price}}
    QUALIFY old_price_eur > 0 AND new_price_eur > 0 AND old_price_eur <> new_price_eur
        AND change_date BETWEEN DATE '2024-07-29' AND DATE '2026-06-03'
), compared AS (
    SELECT
        changes.*,
        coalesce(sum(units) FILTER (day < change_date), 0)::BIGINT AS units_before,
        coalesce(sum(units) FILTER (day >= change_date), 0)::BIGINT AS units_after
    FROM changes
    LEFT JOIN {{daily_product_units}} AS sold ON sold.product_id = changes.product_id
        AND day BETWEEN change_date - 28 AND change_date + 27
    GROUP BY ALL
)
SELECT *, CASE WHEN units_before > 0 AND units_after > 0
    THEN ln(units_after / units_before) / ln(new_price_eur::DOUBLE / old_price_eur::DOUBLE)
END AS arc_elasticity
FROM compared
