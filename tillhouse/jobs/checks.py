"""Routine data quality checks. Each job returns the failing rows unless documented otherwise."""

from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, floor, isnull, when

from tillhouse.functions.dates import utc_midnight
from tillhouse.functions.text import trim_upper
from tillhouse.jobs.inputs import LayerReader
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.summaries import count_by
from tillhouse.operators.unions import union_relations
from tillhouse.quality import (
    comparisons,
    groups,
    keys,
    rows,
    sequences,
    suite,
    values,
    volume,
)
from tillhouse.quality.declared import parse_checks
from tillhouse.quality.layer_tests import source_constraints
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENT_METHODS
from tillhouse.sources.bronze import METADATA_COLUMNS, landing_day, landing_month
from tillhouse.sources.folder import read_bronze, read_source, read_table, read_tables

SUITES_DIR = files("tillhouse.jobs") / "suites"

# Placeholder values that customers enter instead of a real city.
PLACEHOLDER_CITIES = ("n/a", "Unknown", "none", "TEST", "-")

# Expected (min, max) share of monthly payments for each method.
EXPECTED_METHOD_SHARES = {
    "CARD": (0.5, 0.6),
    "PAYPAL": (0.15, 0.25),
    "BANK_TRANSFER": (0.05, 0.12),
    "CASH": (0.1, 0.15),
}

# Maximum bronze-to-source row count ratio. Bronze can be larger because it retains old versions.
MAX_BRONZE_GROWTH = Decimal("1.25")

END_OF_2024 = datetime(2025, 1, 1, tzinfo=UTC)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required column of the bronze order lines."""
    null_rules = {name: isnull(name) for name in ORDER_ITEMS.required}
    violations = rows.check_rules(
        read_table(spark, data_dir, "raw_order_items"), null_rules, "column_name"
    )
    return violations.select("column_name", "_raw_id", "_extracted_at", "order_item_id")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze order lines with a quantity outside 1 to 100 or a non-positive price."""
    rules = {
        "quantity_range": rows.is_out_of_range("quantity", 1, 100),
        "price_positive": rows.is_out_of_range(
            "unit_price", min_value=0, inclusive=False
        ),
    }
    violations = rows.check_rules(read_table(spark, data_dir, "raw_order_items"), rules)
    return violations.select("rule_name", "_raw_id", *ORDER_ITEMS.columns)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze payments that are marked as paid but lack a date or a positive amount."""
    rule = "upper(trim(payment_status)) != 'PAID' or (payment_date is not null and amount > 0)"
    violations = rows.check_expression(
        read_table(spark, data_dir, "raw_payments"), rule
    )
    return violations.select(
        "_raw_id", "payment_id", "payment_status", "payment_date", "amount"
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank strings in bronze customers and flag whether each is empty or contains only spaces."""
    string_columns = [
        name for name, data_type in CUSTOMERS.columns.items() if data_type == "string"
    ]
    blank_rules = {name: rows.is_empty_string(name) for name in string_columns}
    violations = rows.check_rules(
        read_table(spark, data_dir, "raw_customers"), blank_rules, "column_name"
    )
    value = coalesce(
        *[when(col("column_name") == name, col(name)) for name in string_columns]
    )
    is_empty_untrimmed = rows.is_empty_string(value, trim_whitespace=False).alias(
        "empty_untrimmed"
    )
    return violations.select(
        "column_name", "_raw_id", "customer_id", is_empty_untrimmed
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order line IDs in bronze."""
    return keys.check_unique(
        read_table(spark, data_dir, "raw_order_items"), "order_item_id"
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order versions in bronze, keyed by (`order_id`, `updated_at`)."""
    return keys.check_unique_combination(
        read_table(spark, data_dir, "raw_orders"), ["order_id", "updated_at"]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze order lines with no matching bronze product."""
    order_items, products = read_tables(
        spark, data_dir, "raw_order_items", "raw_products"
    )
    orphans = keys.check_relationships(
        order_items, "product_id", products, "product_id"
    )
    return orphans.select("_raw_id", "order_item_id", "from_field")


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid payments with no matching completed order."""
    payments, orders = read_tables(spark, data_dir, "src_payments", "src_orders")
    is_paid = trim_upper("payment_status") == "PAID"
    is_completed = trim_upper("status") == "COMPLETED"
    orphans = keys.check_relationships_where(
        payments, "order_id", orders, "order_id", is_paid, is_completed
    )
    return orphans.select("payment_id", "order_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unsupported payment methods in bronze, with their row counts."""
    payments = read_table(spark, data_dir, "raw_payments")
    return values.check_accepted_values(
        payments, trim_upper("payment_method"), PAYMENT_METHODS
    )


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder city values in bronze customers."""
    return values.check_not_accepted_values(
        read_table(spark, data_dir, "raw_customers"), "city", PLACEHOLDER_CITIES
    )


def check_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a payment method's share of ingested rows is outside its expected range."""
    payments = read_table(spark, data_dir, "raw_payments")
    method = trim_upper("payment_method")
    return values.check_value_distribution(
        payments, method, EXPECTED_METHOD_SHARES, [landing_month()]
    )


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion dates on which fewer than 60% of payments have a payment date."""
    payments = read_table(spark, data_dir, "raw_payments")
    return groups.check_not_null_proportion(
        payments, "payment_date", at_least=0.6, group_by=[landing_day()]
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion dates on which every customer phone is null, suggesting the column was dropped upstream."""
    return groups.check_at_least_one(
        read_table(spark, data_dir, "raw_customers"), "phone", [landing_day()]
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates on which all payments used the same method, suggesting an outage of the others."""
    payments, orders = read_tables(spark, data_dir, "src_payments", "src_orders")
    with_order_date = lookup_join(
        payments, orders.select("order_id", "order_date"), "order_id"
    )
    violations = groups.check_not_constant(
        with_order_date, trim_upper("payment_method"), ["order_date"]
    )
    return violations.withColumnRenamed("value_field", "payment_method")


def check_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_2024
) -> DataFrame:
    """Find customers whose latest bronze order update is more than 90 days before `as_of`."""
    orders = read_table(spark, data_dir, "raw_orders")
    return groups.check_recency(
        orders, "updated_at", "day", 90, group_by=["customer_id"], as_of=as_of
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the bronze order line ID sequence, which indicate missing or replayed lines."""
    return sequences.check_sequential_values(
        read_table(spark, data_dir, "raw_order_items"), "order_item_id"
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose interval from order date to last update is empty or overlaps the customer's next order."""
    orders = LayerReader(spark, data_dir).silver(ORDERS)
    opened_at = utc_midnight("order_date")
    return sequences.check_exclusive_ranges(
        orders, opened_at, "updated_at", ["customer_id"], identify_by=["order_id"]
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze table has between 100% and 125% of its source's row count."""
    source, results = read_source(spark, data_dir), {}
    for name, bronze in read_bronze(spark, data_dir).items():
        source_count = source[name].agg(count("*")).scalar()
        results[name] = volume.validate_row_count(
            bronze, source_count, floor(source_count * MAX_BRONZE_GROWTH)
        )
    return union_relations(results, source_column_name="table_name")


def check_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingested order lines against the previous four weeks to detect missed syncs, drops and spikes."""
    ingestion_dates = read_table(spark, data_dir, "raw_order_items").select(
        landing_day()
    )
    return volume.validate_daily_volume(ingestion_dates, "landing_day")


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source and bronze order line counts, and their difference, for every product."""
    source, bronze = read_tables(spark, data_dir, "src_order_items", "raw_order_items")
    return comparisons.check_equal_rowcount(source, bronze, ["product_id"])


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every order date whether the source has fewer rows than bronze, which retains all versions."""
    source, bronze = read_tables(spark, data_dir, "src_orders", "raw_orders")
    return comparisons.check_fewer_rows_than(source, bronze, ["order_date"])


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that violate the one-to-one relationship between orders and payments."""
    orders, payments = read_tables(spark, data_dir, "src_orders", "src_payments")
    return comparisons.check_cardinality_equality(
        orders, "order_id", payments, "order_id", ("orders", "payments")
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines present only in the source or only in bronze, comparing amounts to the cent."""
    source, bronze = read_tables(spark, data_dir, "src_order_items", "raw_order_items")
    mismatches = comparisons.check_equality(
        source, bronze, exclude_columns=list(METADATA_COLUMNS), precision=2
    )
    return mismatches.withColumn("unit_price", col("unit_price").cast("decimal(38,2)"))


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations in bronze for each of the source database's 40 constraints."""
    results = suite.run_checks(source_constraints(read_bronze(spark, data_dir)))
    counts = results.select("model", "column_name", "test_name", "failures")
    return counts.toDF("table_name", "column_name", "constraint_type", "violations")


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the bronze orders suite, which uses per-check filters and thresholds."""
    suite_toml = (SUITES_DIR / "landed_orders.toml").read_text()
    return suite.run_checks(
        parse_checks(suite_toml, partial(read_table, spark, data_dir))
    )


def custom_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of three cross-table business rules, each defined as a query for its failing rows."""
    orders, order_items, payments, customers = read_tables(
        spark,
        data_dir,
        "src_orders",
        "src_order_items",
        "src_payments",
        "src_customers",
    )
    # Pre-aggregate by day to reduce join skew from the walk-in account and orders with many payments.
    daily_payments = count_by(payments, "order_id", "payment_date")
    paid_before_order = lookup_join(daily_payments, orders, "order_id").where(
        "payment_date < order_date"
    )
    daily_orders = count_by(orders, "customer_id", "order_date")
    ordered_before_signup = lookup_join(daily_orders, customers, "customer_id").where(
        "order_date < signup_date"
    )
    completed_orders = orders.where(trim_upper("status") == "COMPLETED")
    orders_without_lines = keys.check_relationships(
        completed_orders, "order_id", order_items, "order_id"
    )
    return suite.run_checks(
        [
            suite.custom_check(
                "paid_before_ordered", paid_before_order, weight="n_records"
            ),
            suite.custom_check(
                "ordered_before_signup", ordered_before_signup, weight="n_records"
            ),
            suite.custom_check(
                "completed_without_lines", orders_without_lines, error_if="> 100"
            ),
        ]
    )
