"""Approximate dashboard metrics. Sketches shuffle a few kilobytes per month instead of every key or amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    min_by,
    month,
    percentile_approx,
    struct,
    trunc,
    when,
    year,
)

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.sketches import distinct_sketch, fingerprint
from tillhouse.models.gold import join_orders, line_amount
from tillhouse.storage.scratch import materialize

DISTINCT_COUNT_COLUMNS = {
    "approx_orders": "order_id",
    "approx_buyers": "customer_key",
    "approx_products": "product_key",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.0002

# Amounts below this have at most 15 digits including cents, so they round-trip through a double exactly.
_DOUBLE_PRECISION_LIMIT = 10**13


def approx_dashboard_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct orders, buyers and products by month, by year and overall. Rollups merge monthly sketches."""
    order_date = date_from_key("date_key")
    sketches = [
        distinct_sketch(fingerprint(key)).alias(name)
        for name, key in DISTINCT_COUNT_COLUMNS.items()
    ]
    monthly_sketches = (
        fact.where("date_key is not null")
        .groupBy(year(order_date).alias("year"), month(order_date).alias("month"))
        .agg(count("*").alias("lines"), *sketches)
    )
    periods = monthly_sketches.rollup("year", "month").agg(
        F.sum("lines").alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ],
    )
    grain = when(isnull("year"), "all").when(isnull("month"), "year").otherwise("month")
    return periods.select(grain.alias("grain"), "*")


def approx_line_amount_quantiles(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of line amounts per order month.

    Each quantile is an observed amount. The sketch stores doubles, so if any amount exceeds double precision,
    a second pass replaces each estimate with the nearest observed amount in its month.
    """
    order_months = orders.select(
        "order_id", trunc("order_date", "month").alias("order_month")
    )
    amounts = join_orders(items, order_months).select("order_month", line_amount())
    summary = amounts.groupBy("order_month").agg(
        count("*").alias("line_count"),
        F.min("line_amount").alias("min_amount"),
        percentile_approx(
            "line_amount", list(QUANTILES.values()), int(1 / RANK_ERROR)
        ).alias("quantiles"),
        F.max("line_amount").alias("max_amount"),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    estimates = materialize(
        summary.select(
            "order_month", "line_count", "min_amount", *quantiles, "max_amount"
        )
    )
    if estimates.where(
        greatest(-col("min_amount"), "max_amount") >= _DOUBLE_PRECISION_LIMIT
    ).isEmpty():
        return estimates
    amount = col("line_amount")
    nearest = [
        min_by(amount, struct(F.abs(amount - col(name)), amount)).alias(name)
        for name in QUANTILES
    ]
    # The estimates have one row per month, so they are small enough to broadcast.
    joined = amounts.join(broadcast(estimates), "order_month")
    return (
        joined.groupBy(estimates.drop(*QUANTILES).columns)
        .agg(*nearest)
        .select(estimates.columns)
    )
