"""Named end-to-end jobs over the landing tables, and their DuckDB reference SQL."""
