-- Totals per day and store.
SELECT
    sale_date, store_id, count(*) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    coalesce(sum(revenue_eur), 0)::DECIMAL(31, 2) AS revenue_eur,
    coalesce(sum(revenue_eur) FILTER (is_promo), 0)::DECIMAL(31, 2) AS promo_revenue_eur
FROM {{stg_pos_sales}}
WHERE sale_date IS NOT NULL AND store_id IS NOT NULL
GROUP BY sale_date, store_id
