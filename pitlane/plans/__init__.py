"""End-to-end jobs: each takes (spark, tables_dir) and returns a DataFrame."""
