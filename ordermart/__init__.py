"""Order analytics for a web shop on PySpark: from raw extracts to a star schema, marts and models."""

__version__ = "0.1.0"
