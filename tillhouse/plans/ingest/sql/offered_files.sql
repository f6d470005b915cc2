-- The source files that a transfer considers, and whether their name has landed.
SELECT folder, file_name, size_bytes, EXISTS (
    SELECT 1 FROM file_listings AS landed
    WHERE storage_area = 'landing' AND folder = offered.folder AND file_name = offered.file_name
) AS has_landed
FROM file_listings AS offered
WHERE storage_area = 'source' AND (
    (folder IN ('master', 'sales') AND file_name LIKE '%.csv')
    OR (folder = 'competitor' AND file_name LIKE '%.json')
)
