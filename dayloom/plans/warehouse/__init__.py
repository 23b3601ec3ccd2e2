"""The end-to-end pipeline from five sources to fifteen tables, and its post-load checks."""
