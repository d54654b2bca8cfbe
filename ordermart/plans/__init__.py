"""Logical plans for the star schema: two dimension tables and the fact table."""
