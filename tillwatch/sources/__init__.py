"""Data sources and sinks: Parquet, CSV, worksheet grids and JDBC."""
