"""Customer geography and cohort reports.

Sales are aggregated to one row per customer and period before joining the dimension, so the walk-in account
cannot skew the join, regardless of its sales volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, months_between, quarter, trunc, year

from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.dates import date_from_key
from tillhouse.reports.dashboard import sales_by


def sales_by_geography(order_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return quarterly sales by the customer's current location. Unknown customers and dates form null groups."""
    order_date = date_from_key("date_key")
    period_cols = [year(order_date).alias("year"), quarter(order_date).alias("quarter")]
    customer_sales = sales_by(order_sales, *period_cols, "customer_key").join(
        dim_customer, "customer_key", "left"
    )
    return customer_sales.groupBy("year", "quarter", "country", "city").agg(
        money_sum("sales_amount").alias("sales_amount"),
        F.sum("order_count").alias("order_count"),
        count("customer_id").alias("buyers"),
    )


def customer_cohorts(order_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return cohort size, buyers and sales by sign-up month and calendar months since sign-up."""
    members = dim_customer.select(
        "customer_key", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    month = trunc(date_from_key("date_key"), "month").alias("month")
    dated_orders = order_sales.where("date_key is not null")
    monthly_sales = sales_by(dated_orders, month, "customer_key").join(
        members, "customer_key"
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = monthly_sales.groupBy("cohort_month", "month").agg(
        count("*").alias("buyers"), money_sum("sales_amount").alias("sales_amount")
    )
    cohorts = activity.join(cohort_sizes, "cohort_month")
    return cohorts.select(
        "cohort_month", months_since, "cohort_size", "buyers", "sales_amount"
    )
