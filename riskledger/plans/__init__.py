"""End-to-end jobs. Each job function takes a session and the folder holding the
standard tables (``<folder>/<name>.parquet``) and returns a DataFrame."""
