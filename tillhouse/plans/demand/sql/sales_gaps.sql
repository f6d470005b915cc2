-- Long runs without a sale between two selling days of a regular seller.
WITH calendar AS (
    SELECT
        day AS sale_date, count(*) FILTER (isodow(day) < 7) OVER (ORDER BY day) AS open_through,
        open_through - (isodow(day) < 7)::INTEGER AS open_before
    FROM {{span_days}}
), sold AS (
    SELECT DISTINCT store_id, product_id, sale_date FROM {{stg_pos_sales}}
    WHERE units_sold > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    store_id, product_id, sale_date AS last_sale_date,
    lead(sale_date) OVER by_day AS next_sale_date,
    (lead(open_before) OVER by_day - open_through)::INTEGER AS missed_days,
    count(*) OVER (PARTITION BY store_id, product_id) AS selling_days
FROM sold JOIN calendar USING (sale_date)
WINDOW by_day AS (PARTITION BY store_id, product_id ORDER BY sale_date)
QUALIFY selling_days >= 150 AND missed_days >= 18
