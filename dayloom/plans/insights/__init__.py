"""Cross-source analytics jobs."""
