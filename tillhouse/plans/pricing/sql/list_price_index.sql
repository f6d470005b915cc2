-- First-of-month list prices over initial prices, weighted by all units sold.
WITH weights AS (
    SELECT product_id, sum(units_sold)::DOUBLE AS weight FROM {{stg_pos_sales}} GROUP BY product_id
)
SELECT
    category, price_date AS index_month, count(*) AS product_count,
    100 * sum(weight * list_price_eur) / sum(weight * initial_list_price_eur) AS price_index
FROM {{daily_list_price}}
JOIN {{upsert_products}} USING (product_id)
JOIN weights USING (product_id)
WHERE dayofmonth(price_date) = 1 AND list_price_eur > 0 AND initial_list_price_eur > 0
    AND weight > 0 AND category IS NOT NULL
GROUP BY category, price_date
