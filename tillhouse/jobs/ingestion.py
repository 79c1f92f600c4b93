"""Ingestion jobs that load data into bronze or into the shop's source tables.

For upsert jobs, `rows_per_range` is the approximate number of stored rows rewritten when a single row changes.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.jobs.inputs import bootstrap_lakehouse
from tillhouse.models import settlement, silver
from tillhouse.plans.layers import refresh_bronze, sync_bronze, sync_entity
from tillhouse.plans.repair import repair_bronze
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.sources import lake, product_feed, sync
from tillhouse.sources.bronze import to_bronze_rows as as_bronze_rows
from tillhouse.sources.csv_files import load_csv
from tillhouse.sources.folder import read_source, read_table, read_tables
from tillhouse.storage.keyed import ROWS_PER_RANGE
from tillhouse.storage.lakehouse import BRONZE, QUARANTINE, SILVER, SOURCE, Lakehouse

# Default extraction timestamp for a snapshot. A retry must use the same timestamp.
SNAPSHOT_TIME = datetime(2025, 1, 1, 2, tzinfo=UTC)
# Default update timestamp for derived payments.
SETTLEMENT_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def land_bronze(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    extracted_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load raw source payments into bronze with widened types and ingestion metadata. Retries are idempotent."""
    bronze_df = as_bronze_rows(
        read_table(spark, data_dir, "src_payments"), [PAYMENTS.key], extracted_at
    )
    return Lakehouse(spark, root).materialize_table(bronze_df, BRONZE, PAYMENTS.name)


def bronze_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the five bronze tables with a source snapshot, which also removes rows deleted at the source."""
    lakehouse = bootstrap_lakehouse(spark, data_dir, root)
    return refresh_bronze(lakehouse, read_source(spark, data_dir), datetime.now(UTC))


def bronze_incremental_sync(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Incrementally load changed source rows into the five bronze tables, keeping one row per key."""
    lakehouse = bootstrap_lakehouse(
        spark, data_dir, root, rows_per_range=rows_per_range
    )
    return sync_bronze(lakehouse, read_source(spark, data_dir), datetime.now(UTC))


def sync_by_timestamp(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Upsert orders changed since the last sync and return each bronze order with its upsert action."""
    bronze = bootstrap_lakehouse(
        spark, data_dir, root, [ORDERS], rows_per_range
    ).bronze(ORDERS)
    result = sync.sync_by_timestamp(
        read_table(spark, data_dir, "src_orders"), bronze, datetime.now(UTC)
    )
    return sync.with_upsert_actions(
        bronze.read().select(*ORDERS.columns),
        result.extracted,
        result.known_keys,
        ORDERS.key,
    )


def sync_by_id(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append order lines with an id above the bronze high-water mark and return the appended rows."""
    bronze = bootstrap_lakehouse(spark, data_dir, root, [ORDER_ITEMS]).bronze(
        ORDER_ITEMS
    )
    result = sync.sync_by_id(
        read_table(spark, data_dir, "src_order_items"), bronze, datetime.now(UTC)
    )
    line_id = col(ORDER_ITEMS.key)
    cursor = result.before.cursor
    appended_df = bronze.read().where(
        line_id.isNotNull() if cursor is None else line_id > cursor
    )
    return appended_df.select(
        *ORDER_ITEMS.columns, lit(cursor).cast("bigint").alias("cursor_before")
    )


def bronze_repair(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Reconcile bronze orders with the source without a full refresh and return each with any repaired issue."""
    bronze = bootstrap_lakehouse(
        spark, data_dir, root, [ORDERS], rows_per_range
    ).bronze(ORDERS)
    discrepancies_df = repair_bronze(
        read_table(spark, data_dir, "src_orders"), bronze, ORDERS, datetime.now(UTC)
    )
    labelled_df = bronze.read().join(discrepancies_df, ORDERS.key, "left")
    return labelled_df.select(*ORDERS.columns, col("problem").alias("repaired"))


def bronze_lake_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export bronze order lines to monthly partitions, refresh the latest (open) month, and return monthly totals."""
    lines_df = read_table(spark, data_dir, "raw_order_items")
    lake_table = lake.monthly_lake(
        Lakehouse(spark, root).root / "lake" / ORDER_ITEMS.name
    )
    months = lake.export_all(lines_df, lake_table)
    lake.export_months(lines_df, lake_table, months[-1:])
    return lake.monthly_line_totals(lake_table)


def load_customers_csv(
    spark: SparkSession, csv_dir: str, root: str | None = None
) -> DataFrame:
    """Load a directory of customer CSV files with headers into a typed table and quarantine invalid rows."""
    lakehouse = Lakehouse(spark, root)
    target = lakehouse.table(SOURCE, "csv_customers")
    quarantine = lakehouse.table(QUARANTINE, "customer_lines")
    return load_csv(spark, csv_dir, CUSTOMERS, target, quarantine)


def load_product_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse the catalogue service's JSON responses into product rows and quarantine invalid responses."""
    lakehouse = Lakehouse(spark, root)
    target = lakehouse.table(SOURCE, "feed_products")
    quarantine = lakehouse.table(QUARANTINE, "product_feed")
    return product_feed.load_json(
        read_table(spark, data_dir, "product_feed"), target, quarantine
    )


def refresh_products_from_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Upsert each product's latest valid response into the product table, seeding it from the source if missing."""
    lakehouse = Lakehouse(spark, root, rows_per_range)
    products_table = lakehouse.keyed_table(SOURCE, PRODUCTS.name, PRODUCTS.key)
    if not products_table.exists():
        products_table.replace(read_table(spark, data_dir, "src_products"))
    return product_feed.upsert_products(
        products_table, load_product_feed(spark, data_dir, str(lakehouse.root))
    )


def price_and_settle_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settled_at: datetime = SETTLEMENT_TIME,
) -> DataFrame:
    """Price order lines from the catalogue, aggregate them into order totals, and derive each order's payment."""
    order_totals_df, _ = _write_settlement_tables(
        Lakehouse(spark, root), data_dir, settled_at
    )
    payments_df = settlement.derive_payments(order_totals_df, keep=["repriced_lines"])
    return payments_df.select(
        "order_id",
        "amount",
        "repriced_lines",
        "payment_status",
        "payment_method",
        "payment_date",
    )


def settle_and_sync_payments(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settled_at: datetime = SETTLEMENT_TIME,
) -> DataFrame:
    """Derive a source payments table from the repriced orders and load it through bronze into silver."""
    lakehouse = Lakehouse(spark, root)
    _, payments_df = _write_settlement_tables(lakehouse, data_dir, settled_at)
    sync_entity(lakehouse, PAYMENTS, payments_df, datetime.now(UTC))
    cleaned_df = silver.stg_payments(lakehouse.bronze(PAYMENTS).read())
    return lakehouse.materialize_table(
        cleaned_df, SILVER, silver.model_name(PAYMENTS.name)
    )


def _write_settlement_tables(
    lakehouse: Lakehouse, data_dir: str, settled_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Write repriced lines, orders and payments as source tables, and return the orders and payments."""
    items, products, orders = read_tables(
        lakehouse.spark, data_dir, "src_order_items", "src_products", "src_orders"
    )
    write_table = lakehouse.materialize_table
    priced_items_df = write_table(
        settlement.price_line_items(items, products), SOURCE, ORDER_ITEMS.name
    )
    order_totals_df = write_table(
        settlement.recalculate_order_totals(orders, priced_items_df),
        SOURCE,
        ORDERS.name,
    )
    payments_df = settlement.to_source_payments(
        settlement.derive_payments(order_totals_df), settled_at
    )
    return order_totals_df, write_table(payments_df, SOURCE, PAYMENTS.name)
