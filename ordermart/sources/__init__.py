"""Readers and writers for CSV extracts, delivered files, the data lake, databases and the warehouse."""
