"""Batch jobs that build and maintain persisted tables. Each is safe to rerun after a failure."""
