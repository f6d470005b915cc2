-- The lines of each file's latest delivery.
SELECT * FROM landing_lines
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY folder, file_name)
