-- Sales rows per month, and in total.
SELECT coalesce(strftime(sale_date, '%Y_%m'), 'undated') AS month_label, count(*) AS row_count
FROM {{stg_pos_sales}}
GROUP BY ALL
UNION ALL
SELECT 'total', count(*) FROM raw_pos_sales
