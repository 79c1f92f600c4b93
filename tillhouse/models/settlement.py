"""Order pricing and settlement in the source schema: line prices, order totals and payments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.text import trim_lower
from tillhouse.models.gold import line_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import with_serial_number
from tillhouse.shop import ORDERS, PAYMENT_METHODS, PAYMENTS

MAX_PAYMENT_LAG_DAYS = 2


def price_line_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Set each line's unit price to its product's list price, and flag changed lines as `repriced`.

    Lines with no matching product keep their original price.
    """
    joined = lookup_join(
        items,
        products.select("product_id", col("price").alias("_list")),
        "product_id",
        "left",
    )
    price = coalesce("_list", "unit_price")
    return joined.withColumns(
        {"unit_price": price, "repriced": ~price.eqNullSafe(col("unit_price"))}
    ).drop("_list")


def recalculate_order_totals(orders: DataFrame, priced_items: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its lines, and count its `repriced_lines`.

    Orders without lines keep their original total. A total that overflows its type raises an error.
    """
    line_totals = priced_items.groupBy("order_id").agg(
        F.sum(line_amount()).alias("_sum"), count_if("repriced").alias("repriced_lines")
    )
    total = coalesce("_sum", "total_amount").cast(ORDERS.columns["total_amount"])
    joined = orders.join(line_totals, "order_id", "left")
    return joined.withColumns(
        {"total_amount": total, "repriced_lines": or_zero("repriced_lines")}
    ).drop("_sum")


def derive_payments(
    orders: DataFrame,
    method: Column | None = None,
    lag_days: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive one payment per order for its total: paid if completed, pending if pending, otherwise refunded.

    If omitted, `method` and `lag_days` are derived from a hash of the order id, so reruns produce the same
    payments. `keep` lists additional order columns to include in the output.
    """
    order_hash = xxhash64("order_id")
    if method is None:
        methods = lit([code.lower() for code in PAYMENT_METHODS])
        method = get(methods, pmod(order_hash, len(PAYMENT_METHODS)).cast("int"))
    if lag_days is None:
        lag_days = pmod(order_hash, MAX_PAYMENT_LAG_DAYS + 1)
    status = trim_lower("status")
    payment_status = (
        when(status == "completed", "paid")
        .when(status == "pending", "pending")
        .otherwise("refunded")
    )
    return orders.select(
        "order_id",
        method.alias("payment_method"),
        col("total_amount").alias("amount"),
        payment_status.alias("payment_status"),
        date_add("order_date", lag_days.cast("int")).alias("payment_date"),
        *keep,
    )


def to_source_payments(payments: DataFrame, settled_at: datetime) -> DataFrame:
    """Conform derived payments to the source schema. The same orders always get the same sequential ids."""
    numbered = with_serial_number(payments, "order_id", PAYMENTS.key)
    return numbered.withColumn("updated_at", lit(settled_at)).select(*PAYMENTS.columns)
