"""Data sources and sinks: the landing directory, the warehouse and Parquet snapshots."""
