-- Products connected by chains of shared barcodes.
WITH RECURSIVE holders AS (
    SELECT DISTINCT product_id, nullif(ean, '') AS ean
    FROM raw_products
    WHERE product_id IS NOT NULL
), reached(product_id, other_id) AS (
    SELECT product_id, product_id FROM holders
    UNION
    SELECT reached.product_id, next.product_id
    FROM reached
    JOIN holders AS last ON last.product_id = reached.other_id
    JOIN holders AS next ON next.ean = last.ean
), members AS (
    SELECT product_id, min(other_id) AS group_id FROM reached GROUP BY product_id
), sizes AS (
    SELECT group_id, count(DISTINCT product_id) AS product_count, count(DISTINCT ean) AS ean_count
    FROM members JOIN holders USING (product_id)
    GROUP BY group_id
)
SELECT product_id, group_id, product_count, ean_count FROM members JOIN sizes USING (group_id)
