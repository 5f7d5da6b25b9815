"""Data sources and sinks: the lake, its tables, Bronze files and databases."""
