-- Units per product and day, over all staged rows.
SELECT product_id, sale_date AS day, sum(units_sold) AS units FROM {{stg_pos_sales}} GROUP BY ALL
