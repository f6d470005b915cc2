-- Revenue earned while a competitor's quote stood, and while it was lower than our price.
WITH sales AS (
    SELECT * FROM {{stg_pos_sales}}
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL AND revenue_eur IS NOT NULL
), standing AS (
    SELECT product_id, sale_date, arg_max(competitor_price_eur, observed_at) AS price
    FROM (SELECT DISTINCT product_id, sale_date FROM sales)
    JOIN {{upsert_products}} USING (product_id)
    JOIN {{usable_quotes}} USING (ean)
    WHERE observed_at BETWEEN sale_date - 13 AND sale_date
    GROUP BY product_id, sale_date, competitor_name
), cheapest AS (
    SELECT product_id, sale_date, min(price) AS lowest FROM standing GROUP BY ALL
)
SELECT
    product_id, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
    sum(revenue_eur)::DECIMAL(31, 2) AS revenue_eur,
    sum(if(lowest IS NOT NULL, revenue_eur, 0))::DECIMAL(31, 2) AS quoted_revenue_eur,
    count(*) FILTER (lowest < unit_price_eur) AS undercut_rows,
    sum(if(lowest < unit_price_eur, revenue_eur, 0))::DECIMAL(31, 2) AS undercut_revenue_eur
FROM sales LEFT JOIN cheapest USING (product_id, sale_date)
GROUP BY product_id, sale_month
