"""Data sources and sinks: Parquet, databases, catalogs and CSV directories."""
