-- Regional revenue over that of a year before, in comparable stores.
WITH monthly AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month, sum(revenue_eur) AS revenue
    FROM {{upsert_pos_sales}}
    WHERE revenue_eur IS NOT NULL
    GROUP BY ALL
)
SELECT
    region, later.month AS sale_month, count(*) AS store_count,
    sum(later.revenue)::DECIMAL(31, 2) AS revenue_eur,
    sum(earlier.revenue)::DECIMAL(31, 2) AS prior_revenue_eur,
    CASE WHEN prior_revenue_eur > 0 THEN revenue_eur::DOUBLE / prior_revenue_eur END AS growth_ratio
FROM monthly AS later
JOIN monthly AS earlier USING (store_id)
JOIN {{upsert_stores}} USING (store_id)
WHERE later.month = earlier.month + INTERVAL 1 YEAR AND opened_date <= earlier.month
    AND region IS NOT NULL
GROUP BY region, later.month
