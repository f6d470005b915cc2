-- The sales that moved goods, numbered within their month.
SELECT
    strftime(sale_date, 'pos_sales_%Y_%m') AS export_name,
    row_number() OVER (
        PARTITION BY export_name
        ORDER BY sale_date, store_id, product_id, units_sold, unit_price_eur, is_promo
    ) AS row_no,
    sale_date, store_id, product_id, units_sold, unit_price_eur AS unit_price,
    is_promo::INTEGER AS promo_flag
FROM {{stg_pos_sales}}
WHERE sale_date IS NOT NULL AND units_sold <> 0
