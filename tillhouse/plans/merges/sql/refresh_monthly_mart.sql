-- The monthly store mart, rebuilt in full.
SELECT
    store_id, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    coalesce(sum(revenue_eur), 0)::DECIMAL(31, 2) AS revenue_eur,
    coalesce(sum(revenue_eur) FILTER (is_promo), 0)::DECIMAL(31, 2) AS promo_revenue_eur
FROM {{upsert_pos_sales}}
GROUP BY store_id, sale_month
