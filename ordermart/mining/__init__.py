"""Data mining: market basket analysis, duplicate listing detection and customer identity resolution."""
