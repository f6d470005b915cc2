-- Sales per day, week and month of the span.
WITH periods(grain, period_start, period_end) AS (
    SELECT 'day', day, day FROM {{span_days}}
    UNION ALL SELECT 'week', day, day + 6 FROM {{span_days}} WHERE isodow(day) = 1
    UNION ALL SELECT 'month', day, last_day(day) FROM {{span_days}} WHERE dayofmonth(day) = 1
)
SELECT
    grain, period_start, period_end,
    list_sum(list_transform(
        generate_series(period_start, period_end, INTERVAL 1 DAY),
        lambda day: [0.85, 0.85, 0.9, 1.0, 1.35, 1.45, 0][isodow(day)]
    ))::DECIMAL(5, 2) AS weekday_weight,
    count(sale_date) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    coalesce(sum(revenue_eur), 0)::DECIMAL(31, 2) AS revenue_eur
FROM periods LEFT JOIN {{stg_pos_sales}} ON sale_date BETWEEN period_start AND period_end
GROUP BY grain, period_start, period_end
