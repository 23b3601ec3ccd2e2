"""Column expressions for text, numbers, timestamps, JSON, URLs and geospatial data."""
