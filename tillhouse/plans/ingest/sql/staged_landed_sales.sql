-- The landed sales, typed. The load time is left out, as it differs from run to run.
WITH raw_pos_sales AS {{loaded_sales_rows}}
SELECT * EXCLUDE (loaded_at) FROM {{stg_pos_sales}}
