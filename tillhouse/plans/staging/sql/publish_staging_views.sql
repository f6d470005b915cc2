-- The columns of the published staging views.
SELECT 'staging' AS schema_name, model, 'view' AS kind, * EXCLUDE (model) FROM {{staged_columns}}
