"""Health sensor jobs that build nine daily and hourly tables from raw samples and XML exports."""
