-- Each sale with the prices of its day.
SELECT
    sale_date, store_id, product_id, units_sold, unit_price_eur, list_price_eur, on_promo,
    discount_pct, shelf_price_eur
FROM {{priced_sales}}
