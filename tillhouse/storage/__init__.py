"""Table storage: plain Parquet directories on any file system that Spark supports."""
