-- Current sales with attributes, cost and margin.
SELECT
    sale_date, store_id, product_id, category, brand, region, store_format, units_sold, is_promo,
    revenue_eur, (units_sold::DECIMAL(19, 0) * unit_cost_eur)::DECIMAL(21, 2) AS cost_eur,
    revenue_eur - cost_eur AS margin_eur
FROM {{upsert_pos_sales}}
LEFT JOIN {{upsert_products}} USING (product_id)
LEFT JOIN {{upsert_stores}} USING (store_id)
