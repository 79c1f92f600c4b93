"""Aggregate checks over a whole column or per group. Each returns the failing groups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, try_divide
from pyspark.sql.types import DateType

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.dates import utc_add, utc_day, utc_midnight

Groups = Sequence[ColumnOrName]


def check_not_null_proportion(
    df: DataFrame,
    column: ColumnOrName,
    at_least: float,
    at_most: float = 1.0,
    group_by: Groups = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the inclusive bounds."""
    proportions = df.groupBy(*group_by).agg(
        count("*").alias("n_records"),
        try_divide(count(column), count("*")).alias("not_null_proportion"),
    )
    return proportions.where(~col("not_null_proportion").between(at_least, at_most))


def check_at_least_one(
    df: DataFrame, column: ColumnOrName, group_by: Groups = ()
) -> DataFrame:
    """Return groups with no non-null values. An empty table fails if it is not grouped."""
    counts = df.groupBy(*group_by).agg(
        count("*").alias("n_records"), count(column).alias("_filled")
    )
    return counts.where("_filled = 0").drop("_filled")


def check_not_constant(
    df: DataFrame, column: ColumnOrName, group_by: Groups = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value, reported as `value_field`."""
    # Comparing min and max needs only two values per group, whereas a distinct count would shuffle them all.
    min_max = df.groupBy(*group_by).agg(
        F.min(column).alias("value_field"),
        F.max(column).alias("_greatest"),
        count("*").alias("n_records"),
    )
    return min_max.where("value_field = _greatest").drop("_greatest")


def check_recency(
    df: DataFrame,
    field: ColumnOrName,
    datepart: str,
    interval: int,
    ignore_time_component: bool = False,
    group_by: Groups = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return groups whose `most_recent` value is null or more than `interval` dateparts before `as_of` (default: now)."""
    threshold = utc_add(
        datepart, -interval, current_timestamp() if as_of is None else lit(as_of)
    )
    is_date = isinstance(df.select(field).schema[0].dataType, DateType)
    most_recent = (
        utc_midnight(F.max(field)) if is_date else F.max(field).cast("timestamp")
    )
    if ignore_time_component:
        threshold = utc_day(threshold)
        most_recent = utc_day(most_recent)
    latest_per_group = (
        df.groupBy(*group_by)
        .agg(most_recent.alias("most_recent"))
        .withColumn("threshold", threshold)
    )
    return latest_per_group.where("(most_recent >= threshold) is not true")
