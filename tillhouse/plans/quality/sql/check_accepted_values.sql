-- Values outside a column's declared list.
SELECT model, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'stg_products', 'category', category FROM {{stg_products}}
    WHERE category NOT IN (SELECT category FROM {{category_profiles}})
    UNION ALL
    SELECT 'stg_stores', 'region', region FROM {{stg_stores}}
    WHERE region NOT IN ('Berlin', 'Brandenburg')
    UNION ALL
    SELECT 'stg_stores', 'store_format', store_format FROM {{stg_stores}}
    WHERE store_format NOT IN ('Kompakt', 'Standard', 'XL')
    UNION ALL
    SELECT 'stg_promotions', 'discount_pct', discount_pct::VARCHAR FROM {{stg_promotions}}
    WHERE discount_pct NOT IN (10, 15, 20, 25)
) AS unlisted(model, column_name, bad_value)
GROUP BY ALL
