"""I/O for the landing zone, the raw zone, tables and the catalog."""
