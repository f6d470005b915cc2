-- Sales by the month of their file and the month of their date.
WITH filed AS (
    SELECT *, try_strptime(
        regexp_extract(source_file, 'year=\d{4}/month=(0[1-9]|1[0-2])/'), 'year=%Y/month=%m/'
    ) AS filed_under
    FROM {{stg_pos_sales}}
)
SELECT
    coalesce(strftime(filed_under, '%Y_%m'), 'unknown') AS file_month,
    coalesce(strftime(sale_date, '%Y_%m'), 'undated') AS sale_month,
    date_diff('month', sale_date, filed_under::DATE)::INTEGER AS months_late,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    coalesce(sum(revenue_eur), 0)::DECIMAL(31, 2) AS revenue_eur
FROM filed
GROUP BY ALL
