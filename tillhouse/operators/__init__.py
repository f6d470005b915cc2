"""General-purpose DataFrame operators. None requires a large group to fit in a single task."""
