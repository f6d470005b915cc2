-- The landing folders, and the file names that each takes.
FROM (
    VALUES
        ('master', '(products|stores|price_history|promotions)(_\d+)?\.csv'),
        ('sales', 'pos_sales_\d{4}_(0[1-9]|1[0-2])(_\d+)?\.csv'),
        ('competitor', '(?s).*\.json'),
        ('weather', 'weather_berlin\.json')
) AS names(folder, pattern)
