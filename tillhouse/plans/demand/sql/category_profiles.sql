-- Planning assumptions per category: daily units, price elasticity, summer and winter amplitude.
SELECT * FROM (
    VALUES
        ('Bier', 6.0, -1.3, 0.45, 0.0),
        ('Wasser', 8.0, -0.6, 0.55, 0.0),
        ('Softdrinks', 5.0, -1.0, 0.35, 0.0),
        ('Saft', 3.0, -0.9, 0.10, 0.05),
        ('Wein', 2.0, -0.8, 0.0, 0.30),
        ('Spirituosen', 1.2, -0.7, 0.0, 0.50)
) AS profiles(category, base_units, elasticity, summer_amp, winter_amp)
