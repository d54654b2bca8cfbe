"""Data quality checks, reports and quarantine handling for the raw data."""
