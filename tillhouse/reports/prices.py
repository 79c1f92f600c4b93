"""List price history, rebuilt from bronze because the product dimension overwrites old prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lead, struct, when

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum, or_zero
from tillhouse.functions.dates import date_from_key, utc_day
from tillhouse.operators.dedup import latest_per_key
from tillhouse.shop import PRODUCTS
from tillhouse.sources.bronze import version_columns


def price_periods(bronze_products: DataFrame) -> DataFrame:
    """Return each product's `list_price` per [`valid_from`, `valid_to`) period, using each day's latest version."""
    versions = bronze_products.withColumn("valid_from", utc_day(PRODUCTS.change_time))
    latest_per_day = latest_per_key(
        versions, [PRODUCTS.key, "valid_from"], version_columns(PRODUCTS.change_time)
    )
    daily_prices = latest_per_day.withColumn(
        "list_price", col("price").cast(PRODUCTS.columns["price"])
    )
    window = Window.partitionBy(PRODUCTS.key).orderBy("valid_from")
    # Wrap the price in a struct to distinguish a null price from having no previous row.
    price = struct("list_price")
    changes = daily_prices.withColumn(
        "same", lag(price).over(window).eqNullSafe(price)
    ).where("not same")
    valid_to = lead("valid_from").over(window).alias("valid_to")
    return changes.select(PRODUCTS.key, "valid_from", valid_to, "list_price")


def sales_by_price_period(periods: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate `units`, `sales_amount` and `discount_amount` per price period from fact lines with a `product_id`.

    This is an as-of join using a single sort. Lines are pre-aggregated by day to limit skew, so even the
    best-selling product contributes at most one sales row per day to its partition.
    """
    by_day = lines.where("date_key is not null").groupBy(
        PRODUCTS.key, date_from_key("date_key").alias("day")
    )
    daily_totals = by_day.agg(
        F.sum("quantity").alias("units"),
        F.sum(when(isnotnull("unit_price"), col("quantity"))).alias("priced_units"),
        F.sum("line_amount").alias("amount"),
    )
    timeline = periods.withColumn("day", col("valid_from")).unionByName(
        daily_totals, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(PRODUCTS.key).orderBy("day")
    forward_filled = timeline.withColumn(
        "valid_from", F.max("valid_from").over(as_of_window)
    )
    discount = F.max("list_price") * F.sum("priced_units") - F.sum("amount")
    by_period = forward_filled.where("valid_from is not null").groupBy(
        PRODUCTS.key, "valid_from"
    )
    return by_period.agg(
        F.max("valid_to").alias("valid_to"),
        F.max("list_price").alias("list_price"),
        or_zero(F.sum("units")).alias("units"),
        money_sum("amount").alias("sales_amount"),
        or_zero(discount).cast(MONEY_TOTAL_TYPE).alias("discount_amount"),
    )
