"""Data sources and sinks: Parquet tables, archives, JSON directories and databases."""
