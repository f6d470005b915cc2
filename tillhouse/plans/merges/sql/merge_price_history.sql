-- The price periods that history and change requests give together.
WITH points AS (
    SELECT
        product_id, valid_from, list_price_eur, 'history' AS origin, loaded_at AS stated_at,
        NULL AS change_id
    FROM {{stg_price_history}}
    UNION ALL
    SELECT product_id, effective_date, new_list_price, 'change', received_at, change_id
    FROM price_changes
), winners AS (
    SELECT * FROM points
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL AND list_price_eur IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, valid_from
        ORDER BY origin = 'change' DESC, stated_at DESC, change_id DESC, list_price_eur DESC
    ) = 1
), moves AS (
    SELECT * FROM winners
    QUALIFY list_price_eur IS DISTINCT FROM
        lag(list_price_eur) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT
    product_id, valid_from,
    coalesce(lead(valid_from) OVER by_date - 1, DATE '9999-12-31') AS valid_to,
    list_price_eur, lead(valid_from) OVER by_date IS NULL AS is_current, origin
FROM moves
WINDOW by_date AS (PARTITION BY product_id ORDER BY valid_from)
