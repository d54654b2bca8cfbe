"""Aggregates over the star schema, for dashboards and analysts."""
