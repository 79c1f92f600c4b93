"""Jobs that reconcile the layers with the source and profile ingested data.

Gold is read from `root`, or derived from the raw tables if no root is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inputs import LayerReader
from tillhouse.operators.unions import union_relations
from tillhouse.quality import duplicates, reconcile
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.syncs import (
    audit_row_counts,
    audit_syncs,
    measure_ingestion_latency,
)
from tillhouse.shop import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.bronze import METADATA_COLUMNS
from tillhouse.sources.discovery import union_folder_by_prefix
from tillhouse.sources.folder import (
    BRONZE_PREFIX,
    read_bronze,
    read_source,
    read_table,
    read_tables,
)


def reconcile_source_target(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile customer, product, line, order, unit and sales totals between the source and gold."""
    source = read_source(spark, data_dir, [CUSTOMERS, PRODUCTS, ORDER_ITEMS])
    return reconcile.reconcile_source_target(
        source, LayerReader(spark, data_dir, root).star()
    )


def reconcile_daily_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare the source with gold by order date to find mismatches in lines, units or sales."""
    source = read_source(spark, data_dir, [ORDERS, ORDER_ITEMS])
    return reconcile.reconcile_daily_sales(
        source, LayerReader(spark, data_dir, root).star()
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders whose total differs from the sum of their lines or of their payments."""
    tables = read_tables(
        spark, data_dir, "src_orders", "src_order_items", "src_payments"
    )
    return reconcile.reconcile_order_totals(*tables)


def sync_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-sync orders that need a full refresh because a cursor-based sync cannot repair them."""
    return reconcile.find_sync_drift(
        *read_tables(spark, data_dir, "src_orders", "raw_orders"), ORDERS
    )


def union_by_prefix_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily syncs per bronze table. Tables are discovered by prefix, so new ones are included."""
    metadata = union_folder_by_prefix(
        spark,
        data_dir,
        BRONZE_PREFIX,
        include=METADATA_COLUMNS,
        source_column_name="table_name",
    )
    return audit_syncs(metadata)


def bronze_row_accounting(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count rows dropped between bronze and silver by reason: null keys, replayed records and older versions."""
    reader = LayerReader(spark, data_dir, root)
    row_counts = {
        entity.name: audit_row_counts(reader.bronze(entity), entity)
        for entity in ENTITIES
    }
    return union_relations(row_counts, source_column_name="table_name")


def sync_delays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure ingestion latency per table and month to show how far back late-arriving data can change metrics."""
    reader = LayerReader(spark, data_dir, root)
    timestamped_entities = [entity for entity in ENTITIES if entity.change_time]
    latencies = {
        entity.name: measure_ingestion_latency(reader.bronze(entity), entity)
        for entity in timestamped_entities
    }
    return union_relations(latencies, source_column_name="table_name")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column with null, blank and approximate distinct counts."""
    profiles = {
        BRONZE_PREFIX + name: profile_columns(df)
        for name, df in read_bronze(spark, data_dir).items()
    }
    return union_relations(profiles, source_column_name="table_name")


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate customer accounts linked by a shared email or phone number."""
    return duplicates.find_duplicate_customers(
        read_table(spark, data_dir, "src_customers")
    )
