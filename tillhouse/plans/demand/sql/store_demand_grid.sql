-- Expected units of every store, carried product and day.
SELECT
    store_id, product_id, demand_date,
    expected_units * CASE store_format
        WHEN 'Kompakt' THEN 0.6 WHEN 'Standard' THEN 1.0 WHEN 'XL' THEN 1.7
    END AS expected_units
FROM (SELECT DISTINCT store_id, product_id FROM store_assortment)
JOIN {{upsert_stores}} USING (store_id)
JOIN {{expected_demand}} USING (product_id)
