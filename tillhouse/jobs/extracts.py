"""Jobs that reshape, union and summarize individual tables for analysts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number

from tillhouse.functions import keys
from tillhouse.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    safe_add,
    safe_divide,
    safe_subtract,
)
from tillhouse.functions.dates import utc_hour
from tillhouse.functions.geo import UNITS_PER_MILE
from tillhouse.functions.text import trim_lower
from tillhouse.operators import projection, reshape, series, summaries, unions
from tillhouse.reports.products import units_by_brand_and_category
from tillhouse.shop import PAYMENT_METHODS, PAYMENT_STATUSES
from tillhouse.sources.folder import read_table, read_tables
from tillhouse.sources.product_feed import shipping_routes
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize

TRADING_START = datetime(2023, 1, 1, tzinfo=UTC)
TRADING_END = datetime(2025, 1, 1, tzinfo=UTC)


def star_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract customers, omitting contact details. New bronze columns are included automatically."""
    return projection.star(
        read_table(spark, data_dir, "raw_customers"),
        except_=["_META", "_Generation_Id", "EMAIL", "Phone", "fax"],
        prefix="cust_",
        rename={"_raw_id": "record_id", "_extracted_at": "landed_at"},
    )


def nullcheck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in bronze customers so missing values are represented consistently."""
    return projection.empty_strings_to_null(
        read_table(spark, data_dir, "raw_customers")
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and legacy surrogate keys of each bronze customer row, for migrating stored keys."""
    fields = ("customer_id", "email", "city", "signup_date")
    return read_table(spark, data_dir, "raw_customers").select(
        "_raw_id",
        keys.surrogate_key(*fields).alias("row_key"),
        keys.surrogate_key(*fields, nulls_as_empty=True).alias("legacy_key"),
    )


def pivot_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily payments into a count and an amount column per payment method."""
    methods = [code.lower() for code in PAYMENT_METHODS]
    payments = read_table(spark, data_dir, "src_payments")
    totals = payments.groupBy("payment_date", "payment_method").agg(
        count("*").alias("n"), F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount")
    )
    method = trim_lower("payment_method")
    return totals.groupBy("payment_date").agg(
        *reshape.build_pivot_aggregates(
            method, methods, prefix="n_", then_value=col("n")
        ),
        *reshape.build_pivot_aggregates(
            method, methods, prefix="amount_", then_value=col("amount")
        ),
    )


def pivot_discovered_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write units sold by brand, pivoted on the categories found in the data, and return the table unpivoted."""
    pivoted = units_by_brand_and_category(
        *read_tables(spark, data_dir, "src_order_items", "src_products")
    )
    materialized = Lakehouse(spark, root).materialize_table(
        pivoted, "extracts", "units_by_brand_and_category"
    )
    return reshape.unpivot(
        materialized,
        "bigint",
        exclude=["brand"],
        field_name="column_name",
        value_name="units",
    )


def unpivot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot products to long format, with one string value per product and attribute."""
    products = read_table(spark, data_dir, "src_products")
    return reshape.unpivot(products, exclude=["product_id"], remove=["updated_at"])


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union source orders, their bronze versions and their payments into one table."""
    table_names = ("src_orders", "raw_orders", "src_payments")
    tables = dict(
        zip(table_names, read_tables(spark, data_dir, *table_names), strict=True)
    )
    return unions.union_relations(
        tables,
        exclude=["_raw_id", "_meta", "_generation_id"],
        where="order_id is not null",
    )


def expand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bronze order lines into one row per unit for picking and labelling."""
    units = series.expand_rows(
        read_table(spark, data_dir, "raw_order_items"), "quantity", "unit_number"
    )
    return units.select("_raw_id", "order_item_id", "product_id", "unit_number")


def column_values(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the top products by number of bronze order lines with a positive quantity."""
    order_items = read_table(spark, data_dir, "raw_order_items")
    top_products = summaries.column_values(
        order_items, "product_id", max_records=top, where="quantity > 0"
    )
    # At most `top` rows remain, so an unpartitioned window is safe.
    position = row_number().over(
        Window.orderBy(desc("n_records"), asc_nulls_last("value"))
    )
    return top_products.select(position.alias("position"), "value", "n_records")


def date_spine_hourly(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TRADING_START,
    end: datetime = TRADING_END,
) -> DataFrame:
    """Count orders by hour of last update from `start` until `end`, filling empty hours with 0."""
    hour = utc_hour("updated_at").alias("date_hour")
    hourly_counts = (
        read_table(spark, data_dir, "src_orders")
        .groupBy(hour)
        .agg(count("*").alias("changed_orders"))
    )
    return (
        series.date_spine(spark, "hour", start, end)
        .join(hourly_counts, "date_hour", "left")
        .fillna(0)
    )


def series_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by basket size (number of lines) from 1 to the maximum, filling missing sizes with 0."""
    order_items = read_table(spark, data_dir, "src_order_items")
    basket_sizes = order_items.groupBy("order_id").agg(
        count("*").alias("generated_number")
    )
    size_counts = materialize(
        basket_sizes.groupBy("generated_number").agg(count("*").alias("order_count"))
    )
    max_size = size_counts.agg(F.max("generated_number")).first()[0]
    if max_size is None:
        return size_counts
    return (
        series.generate_series(spark, max_size)
        .join(size_counts, "generated_number", "left")
        .fillna(0)
    )


def safe_order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's billed amount, open amount and paid share, handling missing payments and zero totals."""
    orders, payments = read_tables(spark, data_dir, "src_orders", "src_payments")
    statuses = [code.lower() for code in PAYMENT_STATUSES]
    normalized = payments.withColumn("payment_status", trim_lower("payment_status"))
    totals = reshape.pivot(
        normalized,
        ["order_id"],
        "payment_status",
        statuses,
        then_value=col("amount"),
        else_value=None,
    )
    amounts = {
        **{status: col(status) for status in statuses},
        "billed": safe_add(*statuses),
        "open_amount": safe_subtract("total_amount", "paid", "refunded"),
    }
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        *[
            amount.cast(MONEY_TOTAL_TYPE).alias(name)
            for name, amount in amounts.items()
        ],
        safe_divide(col("paid").cast("double"), "total_amount").alias("paid_share"),
    )


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze order lines in unit price buckets of width 15 from 5 to 500, plus underflow and overflow buckets."""
    return summaries.bucket_histogram(
        read_table(spark, data_dir, "raw_order_items"), "unit_price", 5, 500, 33
    )


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize origin-to-depot distances of listed products by depot."""
    routes = shipping_routes(read_table(spark, data_dir, "product_feed"))
    coordinate_columns = ("origin_lat", "origin_lon", "depot_lat", "depot_lon")
    distances = summaries.distance_summary(
        routes, *coordinate_columns, group_by=["depot_name"]
    )
    return distances.withColumn("mean_km", col("mean_mi") * UNITS_PER_MILE["km"])


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reseller listing URLs by host."""
    return summaries.url_host_counts(
        read_table(spark, data_dir, "product_feed"), "listing_url"
    )


def url_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reseller listing URLs by path."""
    return summaries.url_path_counts(
        read_table(spark, data_dir, "product_feed"), "listing_url"
    )


def url_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reseller listing URLs by campaign source and by referrer."""
    feed = read_table(spark, data_dir, "product_feed")
    return summaries.url_parameter_counts(feed, "listing_url", ["utm_source", "ref"])
