"""Gold layer: a star schema of three dimensions and the sales fact table, built from silver.

Dimensions keep no history (SCD Type 1). Their surrogate keys are hashes of the source ids, so the fact table
computes its foreign keys directly, without joining any dimension.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from tillhouse.functions.dates import date_attributes, date_key
from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.joins import lookup_join, salted_lookup_join
from tillhouse.operators.series import date_spine_from_column

MODEL_NAMES = ("dim_customer", "dim_product", "dim_date", "fact_sales")

# Maps the name of a source id column to its key expression in the star schema.
KeyResolver = Callable[[str], Column]


def line_amount() -> Column:
    """Return quantity times unit price without rounding, or null if either is null."""
    return (col("quantity") * col("unit_price")).alias("line_amount")


def dim_customer(
    customers: DataFrame, *extra_columns: str, key: KeyResolver = surrogate_key
) -> DataFrame:
    """Return one row per silver customer, with or without orders. Null name parts are omitted from `full_name`."""
    return customers.select(
        key("customer_id").alias("customer_key"),
        "customer_id",
        concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "email",
        "city",
        "country",
        "signup_date",
        *extra_columns,
    )


def dim_product(products: DataFrame, key: KeyResolver = surrogate_key) -> DataFrame:
    """Return one row per silver product, including out-of-stock and unsold products."""
    product_key = key("product_id").alias("product_key")
    return products.select(
        product_key, "product_id", "product_name", "category", "brand", "price"
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first order to the last, so that trends include days without sales."""
    return date_spine_from_column(orders, "order_date").select(
        date_attributes("order_date")
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return one payment method and status per order, taking the maximum of each column independently."""
    aggregations = [
        F.max(name).alias(name) for name in ("payment_method", "payment_status")
    ]
    return payments.groupBy("order_id").agg(*aggregations)


def join_orders(items: DataFrame, orders: DataFrame, salted: bool = False) -> DataFrame:
    """Inner join order lines to their orders, dropping unmatched rows on both sides.

    `salted` splits skewed orders regardless of session settings. It reads `items` twice, so materialize it first.
    """
    if salted:
        return salted_lookup_join(items, orders, "order_id", ["order_item_id"])
    return lookup_join(items, orders, "order_id")


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's payment method and status, or nulls if it has no payment. The row count is unchanged."""
    return orders.join(aggregate_payments_by_order(payments), "order_id", "left")


def sales_lines(
    items: DataFrame,
    orders: DataFrame,
    *order_columns: str,
    key: KeyResolver = surrogate_key,
    salted: bool = False
) -> DataFrame:
    """Build the sales fact without payment columns, which most reports do not need.

    Ids are hashed after the join, since they are much smaller to shuffle than the surrogate keys.
    """
    dated_orders = orders.select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_key"),
        *order_columns,
    )
    return join_orders(items, dated_orders, salted).select(
        key("order_item_id").alias("sales_key"),
        "order_id",
        "order_item_id",
        key("customer_id").alias("customer_key"),
        key("product_id").alias("product_key"),
        "date_key",
        "quantity",
        "unit_price",
        line_amount(),
        *order_columns,
    )


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    key: KeyResolver = surrogate_key,
    salted: bool = False,
) -> DataFrame:
    """Return one row per order line with a matching order. All order statuses are included, so sales are gross.

    Payments are joined to orders first, so the lines, the largest input, go through only one join.
    """
    orders_with_payments = join_payments(orders, payments)
    return sales_lines(
        items,
        orders_with_payments,
        "payment_method",
        "payment_status",
        key=key,
        salted=salted,
    )


def aggregate_lines_by_order(lines: DataFrame, *order_columns: str) -> DataFrame:
    """Aggregate `line_count`, `units` and `sales_amount` by `order_id` and `order_columns`."""
    return lines.groupBy("order_id", *order_columns).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("sales_amount"),
    )


def order_sales(
    items: DataFrame, orders: DataFrame, key: KeyResolver = surrogate_key
) -> DataFrame:
    """Roll up sales to order grain. Lines are aggregated before the join to avoid skew from large orders."""
    return _with_dimension_keys(orders, key).join(
        aggregate_lines_by_order(items.select("*", line_amount())), "order_id"
    )


def product_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Roll up sales of known products by order and the given product attributes, with each order's `date_key`.

    Lines are aggregated before the join to orders, so even a large order contributes one row per attribute value.
    The result is partitioned by `order_id`, like the deduplicated orders, which are therefore not shuffled again.
    """
    enriched_items = lookup_join(
        items.select("*", line_amount()), products, "product_id"
    )
    dated_orders = orders.select("order_id", date_key("order_date").alias("date_key"))
    return aggregate_lines_by_order(enriched_items, *attributes).join(
        dated_orders, "order_id"
    )


def _with_dimension_keys(orders: DataFrame, key: KeyResolver) -> DataFrame:
    keys = [
        key("customer_id").alias("customer_key"),
        date_key("order_date").alias("date_key"),
    ]
    return orders.select("order_id", *keys)
