-- The days of the trading span, with their weekday factor and seasonal curves.
SELECT
    day,
    [0.85, 0.85, 0.9, 1.0, 1.35, 1.45, 0][isodow(day)] AS weekday_factor,
    exp(-0.5 * pow((dayofyear(day) - 200) / 45, 2)) AS summer,
    exp(-0.5 * pow(least(dayofyear(day), 366 - dayofyear(day)) / 25, 2)) AS winter
FROM (SELECT DATE '2024-07-01' + range::INTEGER AS day FROM range(730))
