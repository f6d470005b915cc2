-- Each store's monthly revenue against a year earlier, split into volume, mix, price and range.
WITH monthly AS (
    SELECT store_id, product_id, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(units_sold)::DOUBLE AS u1, sum(revenue_eur) AS r1
    FROM {{upsert_pos_sales}}
    WHERE units_sold > 0 AND revenue_eur IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT store_id, product_id, (sale_month + INTERVAL 1 YEAR)::DATE AS sale_month,
           u1 AS u0, r1 AS r0
    FROM monthly
), sums AS (
    SELECT store_id, sale_month, sum(r0) AS prior, sum(r1) AS revenue,
           sum(r1) FILTER (u0 IS NULL) AS gained, sum(r0) FILTER (u1 IS NULL) AS lost,
           (sum(r0) FILTER (u1 > 0))::DOUBLE AS common_before,
           (sum(r1) FILTER (u0 > 0))::DOUBLE AS common_now,
           sum(u1) FILTER (u0 > 0) / sum(u0) FILTER (u1 > 0) AS growth,
           sum(u1 * r0::DOUBLE / u0) AS at_old_prices
    FROM monthly FULL JOIN earlier USING (store_id, product_id, sale_month)
    WHERE sale_month BETWEEN DATE '2025-07-01' AND DATE '2026-06-01'
    GROUP BY ALL
), steps AS (
    SELECT *, list_transform(
        [common_before * growth - common_before, at_old_prices - common_before * growth,
         common_now - at_old_prices],
        lambda step: if(abs(step) >= 1e-6, step, 0)) AS steps
    FROM sums
)
SELECT store_id, sale_month, coalesce(prior, 0)::DECIMAL(31, 2) AS prior_revenue_eur,
       steps[1] AS volume_eur, steps[2] AS mix_eur, steps[3] AS price_eur,
       coalesce(gained, 0)::DECIMAL(31, 2) AS new_products_eur,
       coalesce(lost, 0)::DECIMAL(31, 2) AS lost_products_eur,
       coalesce(revenue, 0)::DECIMAL(31, 2) AS revenue_eur
FROM steps
