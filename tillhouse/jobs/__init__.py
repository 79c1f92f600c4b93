"""Built-in jobs. Every public function in these modules takes a SparkSession and a data directory.

The data directory is read-only and contains `<name>.parquet` tables: `src_*` is a snapshot of the source database
and `raw_*` is the data ingested by earlier syncs. Jobs that write tables also take a lakehouse `root`;
without one, they write to a temporary directory that lasts for the lifetime of the Spark application.
"""
