"""File ingestion into the landing zone, raw zone and tables, and file exports."""
