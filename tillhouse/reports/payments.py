"""Gross sales broken down by payment method and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.dates import date_from_key
from tillhouse.reports.dashboard import sales_by
from tillhouse.shop import PAYMENT_STATUSES


def sales_by_payment(paid_order_sales: DataFrame) -> DataFrame:
    """Return monthly sales per payment method, split by status. Unknown or null statuses count as unsettled."""
    month = trunc(date_from_key("date_key"), "month").alias("order_month")
    by_status = sales_by(paid_order_sales, month, "payment_method", "payment_status")
    status = col("payment_status")
    conditions = {code.lower(): status == code for code in PAYMENT_STATUSES}
    conditions["unsettled"] = status.isNull() | ~status.isin(*PAYMENT_STATUSES)
    return by_status.groupBy("order_month", "payment_method").agg(
        F.sum("order_count").alias("order_count"),
        money_sum("sales_amount").alias("gross_sales"),
        *[
            money_sum(when(cond, col("sales_amount"))).alias(f"{name}_sales")
            for name, cond in conditions.items()
        ],
    )
