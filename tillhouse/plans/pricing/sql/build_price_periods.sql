-- Gapless periods from the winning request of each product and day.
WITH winners AS (
    SELECT * FROM price_changes
    WHERE product_id IS NOT NULL AND effective_date IS NOT NULL AND new_list_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, effective_date ORDER BY received_at DESC, change_id DESC
    ) = 1
)
SELECT
    product_id, effective_date AS valid_from,
    coalesce(lead(effective_date) OVER by_date - 1, DATE '9999-12-31') AS valid_to,
    new_list_price AS list_price_eur, lead(effective_date) OVER by_date IS NULL AS is_current
FROM winners
WINDOW by_date AS (PARTITION BY product_id ORDER BY effective_date)
