-- Totals for every subset of month, category and region.
SELECT
    grouping(sale_month, category, region)::INTEGER AS total_level, sale_month, category, region,
    count(*) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    coalesce(sum(revenue_eur), 0)::DECIMAL(31, 2) AS revenue_eur,
    coalesce(sum(margin_eur), 0)::DECIMAL(32, 2) AS margin_eur
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM {{sales_margin_mart}})
GROUP BY CUBE (sale_month, category, region)
HAVING count(*) > 0
