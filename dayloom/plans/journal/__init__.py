"""The mood journal: entries and uploaded CSV files, the mood and tag tables, and tag reports."""
