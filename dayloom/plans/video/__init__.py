"""Video activity: paginated feeds and HTML history merged into one table, and channel reports."""
