"""Jobs that build the silver and gold layers, plus the nightly end-to-end pipeline."""

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs.inputs import LayerReader, bootstrap_lakehouse
from tillhouse.models import silver
from tillhouse.models.star import DerivedStar
from tillhouse.plans.fact_merge import merge_into_fact
from tillhouse.plans.layers import (
    build_gold_models,
    build_test_report,
    silver_models,
    write_layer,
)
from tillhouse.plans.medallion import MedallionRun
from tillhouse.plans.screening import write_validated_silver
from tillhouse.quality.layer_tests import gold_checks, silver_checks
from tillhouse.quality.suite import collect_failing_rows
from tillhouse.shop import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from tillhouse.sources.folder import BRONZE_PREFIX, read_source, table_path
from tillhouse.storage.catalog import build_data_dictionary, publish_view
from tillhouse.storage.keyed import ROWS_PER_RANGE
from tillhouse.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.storage.scratch import materialize

BRONZE_SCHEMA = "raw"


def medallion_full_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run and reconcile a full load through bronze, silver and gold, with data tests gating each stage."""
    run = MedallionRun(
        Lakehouse(spark, root), read_source(spark, data_dir), full_refresh=True
    )
    return run.report(run.execute())


def medallion_incremental_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Run the nightly load: sync source changes into bronze and rebuild downstream layers, gated by data tests."""
    lakehouse = bootstrap_lakehouse(
        spark, data_dir, root, rows_per_range=rows_per_range
    )
    run = MedallionRun(lakehouse, read_source(spark, data_dir))
    return run.report(run.execute())


def silver_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the five cleaned silver tables and return the results of their 23 data tests."""
    models = silver_models(LayerReader(spark, data_dir, root).bronze, few_repeats=False)
    silver_tables = write_layer(Lakehouse(spark, root), SILVER, models)
    return build_test_report(silver_tables, silver_checks(silver_tables))


def silver_test_findings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the rows and values that fail each silver test, building any missing silver tables first."""
    lakehouse = Lakehouse(spark, root)
    models = silver_models(LayerReader(spark, data_dir, root).bronze, few_repeats=False)
    existing_tables = lakehouse.table_names(SILVER)
    write_layer(
        lakehouse,
        SILVER,
        {name: model for name, model in models.items() if name not in existing_tables},
    )
    return collect_failing_rows(silver_checks(lakehouse.scan_layer(SILVER))).drop(
        "name"
    )


def silver_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid rows to silver, quarantine rows that fail its tests, and count rows by validation result."""
    return write_validated_silver(
        Lakehouse(spark, root), LayerReader(spark, data_dir, root).bronze
    )


def gold_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the star schema without running silver tests and return the results of the 21 gold data tests."""
    lakehouse = Lakehouse(spark, root)
    reader = LayerReader(spark, data_dir, root)
    orders_df = reader.silver(ORDERS)
    if not lakehouse.table(SILVER, silver.model_name(ORDERS.name)).exists():
        # The date dimension and the fact table both read orders, so materialize them to avoid deduplicating twice.
        orders_df = materialize(
            orders_df.select("order_id", "customer_id", "order_date")
        )
    gold_tables = write_layer(
        lakehouse,
        GOLD,
        build_gold_models(lambda e: orders_df if e is ORDERS else reader.silver(e)),
    )
    return build_test_report(gold_tables, gold_checks(gold_tables))


def publish_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild silver and gold, publish all three layers as SQL schemas, and return a data dictionary."""
    lakehouse = Lakehouse(spark, root)
    get_bronze = cache(LayerReader(spark, data_dir, root).bronze)
    silver_tables = write_layer(
        lakehouse, SILVER, silver_models(get_bronze, few_repeats=False)
    )
    gold_tables = write_layer(
        lakehouse,
        GOLD,
        build_gold_models(lambda e: silver_tables[silver.model_name(e.name)]),
    )
    lakehouse.publish(SILVER, tables=silver_tables)
    lakehouse.publish(GOLD, tables=gold_tables)
    for entity in ENTITIES:
        bronze_table = lakehouse.bronze(entity)
        path = (
            bronze_table.path
            if bronze_table.exists()
            else table_path(data_dir, BRONZE_PREFIX + entity.name)
        )
        publish_view(
            spark,
            BRONZE_SCHEMA,
            entity.name,
            path,
            get_bronze(entity).columns,
            evolving=True,
        )
    tables_by_schema = {
        BRONZE_SCHEMA: [entity.name for entity in ENTITIES],
        SILVER: silver_tables,
        GOLD: gold_tables,
    }
    return build_data_dictionary(
        spark,
        [
            (schema, name)
            for schema in tables_by_schema
            for name in tables_by_schema[schema]
        ],
    )


def stg_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each customer's latest version, with trimmed text and normalized case for email, city and country."""
    return _materialize_silver(spark, data_dir, root, CUSTOMERS)


def stg_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each product's latest version, with trimmed text, a title-cased category and a price in cents."""
    return _materialize_silver(spark, data_dir, root, PRODUCTS)


def stg_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each order's latest version, with an upper-case status and a total in cents."""
    return _materialize_silver(spark, data_dir, root, ORDERS)


def stg_order_items(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write deduplicated order lines. Lines have no update timestamp, so the last ingested row is kept."""
    return _materialize_silver(spark, data_dir, root, ORDER_ITEMS)


def stg_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each payment's latest version, with upper-case codes and an amount in cents."""
    return _materialize_silver(spark, data_dir, root, PAYMENTS)


def dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer dimension: each customer's current state, with a hashed surrogate key and a full name."""
    return _materialize_gold(spark, data_dir, root, "dim_customer")


def dim_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the product dimension: the current state of every product, sold or not, with a hashed surrogate key."""
    return _materialize_gold(spark, data_dir, root, "dim_product")


def dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the date dimension, covering every day from the first order date to the last."""
    return _materialize_gold(spark, data_dir, root, "dim_date")


def fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the sales fact table: one row per order line, with dimension keys, amount and order payment details."""
    return _materialize_gold(spark, data_dir, root, "fact_sales")


def fact_sales_merge(
    spark: SparkSession,
    data_dir: str,
    root: str,
    since: datetime,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Merge bronze rows extracted at or after `since` into the sales fact table and return the changed lines."""
    reader = LayerReader(spark, data_dir, root)
    bronze_tables = {
        entity.name: reader.bronze(entity) for entity in (ORDER_ITEMS, ORDERS, PAYMENTS)
    }
    batch = {
        name: df.where(col("_extracted_at") >= since)
        for name, df in bronze_tables.items()
    }
    fact_table = Lakehouse(spark, root, rows_per_range).keyed_table(
        GOLD, "fact_sales", ORDER_ITEMS.key
    )
    return merge_into_fact(fact_table, bronze_tables, batch)


def _materialize_silver(
    spark: SparkSession, data_dir: str, root: str | None, entity: Entity
) -> DataFrame:
    model = silver.stage(LayerReader(spark, data_dir, root).bronze(entity), entity)
    return Lakehouse(spark, root).materialize_table(
        model, SILVER, silver.model_name(entity.name)
    )


def _materialize_gold(
    spark: SparkSession, data_dir: str, root: str | None, name: str
) -> DataFrame:
    model = getattr(DerivedStar(LayerReader(spark, data_dir, root).silver), name)
    return Lakehouse(spark, root).materialize_table(model, GOLD, name)
