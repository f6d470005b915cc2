-- Each store's monthly expectation, and the sales inside and outside its grid.
WITH cells AS (
    SELECT store_id, product_id, demand_date AS sale_date, expected_units AS expected
    FROM {{store_demand_grid}}
    WHERE expected_units IS NOT NULL
)
SELECT
    store_id, date_trunc('month', sale_date)::DATE AS sale_month, sum(expected) AS expected_units,
    coalesce(sum(units_sold) FILTER (expected IS NOT NULL), 0)::BIGINT AS actual_units,
    coalesce(sum(units_sold) FILTER (expected IS NULL), 0)::BIGINT AS unplanned_units,
    actual_units / nullif(expected_units, 0) AS attainment
FROM cells FULL JOIN {{upsert_pos_sales}} USING (store_id, product_id, sale_date)
GROUP BY store_id, sale_month
HAVING count(expected) > 0
