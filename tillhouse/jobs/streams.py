"""Streaming jobs for a data directory in which each table is a landing directory for Parquet files.

Each job processes the files added since its last run with the same `root`, stops, and returns its output
table. The table and its checkpoint are stored under `<root>/streams/<name>`. For upsert jobs,
`rows_per_range` is the approximate number of stored rows rewritten when a single row changes.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, Entity
from tillhouse.sources.bronze import bronze_schema
from tillhouse.sources.folder import BRONZE_PREFIX, SOURCE_PREFIX, table_path
from tillhouse.sources.lake import monthly_lake
from tillhouse.storage.keyed import ROWS_PER_RANGE, KeyedTable
from tillhouse.storage.paths import StoragePath
from tillhouse.streaming import ingest, upserts
from tillhouse.streaming.daily_sales import DailySales
from tillhouse.streaming.quality_gate import QualityGate, get_payment_verdict
from tillhouse.streaming.runner import read_landing_stream


def stream_bronze(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Append new source order line files to a bronze table with exactly-once semantics."""
    stream_path = _get_stream_path(spark, root, "bronze_order_items")
    lines_df = read_landing_stream(
        spark,
        table_path(data_dir, SOURCE_PREFIX + ORDER_ITEMS.name),
        ORDER_ITEMS.schema,
    )
    ingest.stream_bronze(
        lines_df, ORDER_ITEMS.key, stream_path / "table", stream_path / "checkpoint"
    )
    return spark.read.schema(bronze_schema(ORDER_ITEMS)).parquet(
        str(stream_path / "table")
    )


def stream_drop_replays(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Deduplicate the order line stream so that replayed records are written only once."""
    stream_path = _get_stream_path(spark, root, "distinct_order_items")
    lake = monthly_lake(stream_path / "table")
    ingest.stream_deduplicate(
        _read_bronze_stream(spark, data_dir, ORDER_ITEMS),
        lake,
        stream_path / "checkpoint",
    )
    return lake.read().select("_raw_id", "_extracted_at", *ORDER_ITEMS.columns)


def stream_upsert(
    spark: SparkSession, data_dir: str, root: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Upsert the latest version of each order, even when versions arrive out of order."""
    stream_path = _get_stream_path(spark, root, "current_orders")
    target = KeyedTable(
        stream_path / "table", ORDERS.key, bronze_schema(ORDERS), rows_per_range
    )
    upserts.stream_upsert(
        _read_bronze_stream(spark, data_dir, ORDERS), target, stream_path / "checkpoint"
    )
    return target.read().select("_raw_id", "_extracted_at", *ORDERS.columns)


def stream_dim_customer(
    spark: SparkSession, data_dir: str, root: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Upsert incoming customer versions into the customer dimension."""
    stream_path = _get_stream_path(spark, root, "dim_customer")
    versions_df = upserts.build_versioned_dimension(
        _read_bronze_stream(spark, data_dir, CUSTOMERS)
    )
    target = KeyedTable(
        stream_path / "table", CUSTOMERS.key, versions_df.schema, rows_per_range
    )
    upserts.stream_upsert(versions_df, target, stream_path / "checkpoint")
    return target.read().drop(*upserts.CUSTOMER_VERSION_COLUMNS)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, root: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Update daily sales from incoming orders and lines, correcting earlier days for late-arriving data."""
    sales = DailySales(_get_stream_path(spark, root, "daily_sales"), rows_per_range)
    sales.run(
        _read_bronze_stream(spark, data_dir, ORDERS),
        _read_bronze_stream(spark, data_dir, ORDER_ITEMS),
    )
    return sales.read()


def stream_quality_gate(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Route incoming payments to the valid or quarantine table and return daily counts by validation result."""
    quality_gate = QualityGate(
        _get_stream_path(spark, root, "checked_payments"), get_payment_verdict()
    )
    quality_gate.run(_read_bronze_stream(spark, data_dir, PAYMENTS))
    return quality_gate.verdict_counts()


def _get_stream_path(spark: SparkSession, root: str, name: str) -> StoragePath:
    return StoragePath(spark, root) / "streams" / name


def _read_bronze_stream(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return read_landing_stream(
        spark, table_path(data_dir, BRONZE_PREFIX + entity.name), bronze_schema(entity)
    )
