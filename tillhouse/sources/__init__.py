"""Data ingestion: readers for table folders, files and databases, and syncs into the bronze layer."""
