-- The ten products with the most revenue per month and category.
WITH revenue AS (
    SELECT
        date_trunc('month', sale_date)::DATE AS sale_month, category, product_id,
        sum(revenue_eur)::DECIMAL(31, 2) AS revenue_eur
    FROM {{upsert_pos_sales}} JOIN {{upsert_products}} USING (product_id)
    WHERE revenue_eur IS NOT NULL AND category IS NOT NULL
    GROUP BY sale_month, category, product_id
)
SELECT
    sale_month, category,
    (row_number() OVER (shelf ORDER BY revenue_eur DESC, product_id))::INTEGER AS revenue_rank,
    product_id, revenue_eur,
    CASE WHEN sum(revenue_eur) OVER shelf > 0
        THEN revenue_eur::DOUBLE / sum(revenue_eur) OVER shelf END AS revenue_share
FROM revenue
WINDOW shelf AS (PARTITION BY sale_month, category)
QUALIFY revenue_rank <= 10
