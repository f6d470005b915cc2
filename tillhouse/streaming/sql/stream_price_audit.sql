-- Sales whose price or flag disagrees with the calendars.
SELECT
    sale_date, store_id, product_id, unit_price_eur, shelf_price_eur,
    unit_price_eur - shelf_price_eur AS difference_eur, is_promo, on_promo,
    CASE WHEN difference_eur <> 0 AND is_promo <> on_promo THEN 'both'
        WHEN difference_eur <> 0 THEN 'price' ELSE 'flag' END AS problem,
    source_file
FROM {{priced_sales}}
WHERE shelf_price_eur IS NOT NULL AND (difference_eur <> 0 OR is_promo <> on_promo)
