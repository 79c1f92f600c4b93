"""Dashboard KPIs and sales trends, computed from `order_sales`, the order-level rollup of the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, trunc

from tillhouse.functions.arithmetic import money_sum, or_zero
from tillhouse.functions.columns import ColumnOrName

GRAINS = ("day", "month", "quarter", "year")


def sales_by(order_sales: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Aggregate `sales_amount` and `order_count` per group."""
    return order_sales.groupBy(*group_by).agg(
        money_sum("sales_amount").alias("sales_amount"), count("*").alias("order_count")
    )


def total_sales(order_sales: DataFrame) -> DataFrame:
    """Return one row with total gross sales."""
    return sales_by(order_sales).select(col("sales_amount").alias("total_sales"))


def total_orders(order_sales: DataFrame) -> DataFrame:
    """Return one row with the number of orders that have at least one line."""
    return sales_by(order_sales).select(col("order_count").alias("total_orders"))


def total_customers(order_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return one row with the number of registered customers and how many of them made a purchase."""
    return dashboard_kpis(order_sales, dim_customer).select(
        "total_customers", "buying_customers"
    )


def dashboard_kpis(order_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute total sales, orders, customers and buying customers in a single scan of the sales."""
    customer_sales = sales_by(order_sales, "customer_key").join(
        dim_customer, "customer_key", "full"
    )
    return customer_sales.agg(
        money_sum("sales_amount").alias("total_sales"),
        or_zero(F.sum("order_count")).alias("total_orders"),
        count("customer_id").alias("total_customers"),
        count_if(isnotnull("customer_id") & isnotnull("order_count")).alias(
            "buying_customers"
        ),
    )


def sales_trend(
    order_sales: DataFrame, dim_date: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return sales and orders for every period in `dim_date` at each grain, with zeros for empty periods."""
    if unknown := set(grains) - {"week", *GRAINS}:
        raise ValueError(f"unknown grains: {sorted(unknown)}")
    daily_totals = dim_date.join(sales_by(order_sales, "date_key"), "date_key", "left")
    period_starts = [
        (col("date") if grain == "day" else trunc("date", grain)).alias(grain)
        for grain in grains
    ]
    periods = daily_totals.unpivot(
        ["sales_amount", "order_count"], period_starts, "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        money_sum("sales_amount").alias("sales_amount"),
        or_zero(F.sum("order_count")).alias("order_count"),
    )


def daily_activity(order_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return line, order and buyer counts and sales for every day in `dim_date`."""
    daily_totals = order_sales.groupBy("date_key").agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("order_count"),
        count_distinct("customer_key").alias("buyers"),
        money_sum("sales_amount").alias("sales_amount"),
    )
    return dim_date.select("date_key").join(daily_totals, "date_key", "left").fillna(0)
