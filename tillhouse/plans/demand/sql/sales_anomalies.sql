-- Sales more than eight median absolute deviations above their pair's median.
WITH sold AS (SELECT * FROM {{upsert_pos_sales}} WHERE units_sold > 0),
usual AS (
    SELECT
        store_id, product_id, median(units_sold::DOUBLE) AS median_units,
        mad(units_sold::DOUBLE) AS mad_units
    FROM sold
    GROUP BY store_id, product_id
    HAVING count(*) >= 20
)
SELECT
    sale_date, store_id, product_id, units_sold, median_units, mad_units,
    (units_sold - median_units) / greatest(mad_units, 1) AS score
FROM sold JOIN usual USING (store_id, product_id)
WHERE score > 8
