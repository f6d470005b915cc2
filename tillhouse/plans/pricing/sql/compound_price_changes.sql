-- Percentage changes applied one after the other, never going below 0.39.
WITH steps AS (
    SELECT
        change_id, product_id, effective_date, (row_number() OVER so_far)::INTEGER AS step_no,
        list_reduce(
            list_prepend(initial_list_price_eur::DOUBLE, list(change_pct::DOUBLE) OVER so_far),
            lambda price, pct: greatest(0.39::DOUBLE, price * (1 + pct / 100))
        ) AS running_price
    FROM (SELECT DISTINCT * FROM price_changes)
    JOIN {{upsert_products}} USING (product_id)
    WHERE effective_date IS NOT NULL AND change_pct IS NOT NULL
        AND initial_list_price_eur IS NOT NULL
    WINDOW so_far AS (PARTITION BY product_id ORDER BY effective_date, change_id)
)
SELECT *, try_cast(round_even(running_price * 100, 0) / 100 AS DECIMAL(10, 2)) AS list_price_eur
FROM steps
