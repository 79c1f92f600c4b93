"""Frequency tables and summaries of single columns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    width_bucket,
)
from pyspark.sql.types import DecimalType, IntegralType

from tillhouse.functions.arithmetic import exact_bucket
from tillhouse.functions.columns import (
    ColumnOrName,
    exact_column,
    to_column,
    to_expression,
)
from tillhouse.functions.geo import haversine_distance
from tillhouse.functions.urls import url_host, url_parameter, url_path
from tillhouse.operators.unions import union_all

Bound = Column | Decimal | float

IDS_PER_TASK = 400_000


def count_by(df: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Count the rows per group as `n_records`. Nulls form their own group."""
    return df.groupBy(*group_by).agg(count("*").alias("n_records"))


def count_distinct_ids(
    df: DataFrame, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the exact count of distinct non-null values per group as `n_ids`, omitting groups with none.

    Intended for high-cardinality columns. A plain distinct count would hold every id a task scans in memory
    without reducing the shuffle, so the ids are first repartitioned based on the row count. This triggers an
    eager count of `df`, which should therefore be a stored table.
    """
    ids = df.select(*group_by, column).where(isnotnull(column))
    partitioned = ids.repartition(df.count() // IDS_PER_TASK + 1, *group_by, column)
    return partitioned.groupBy(*group_by).agg(count_distinct(column).alias("n_ids"))


def count_rows_per_table(
    tables: Mapping[str, DataFrame], group_by: Sequence[str]
) -> DataFrame:
    """Count the rows per group in each table, with one count column named after each table.

    The tables are unioned and aggregated once, so null group keys match and no join is needed.
    """
    group_cols = [exact_column(name) for name in group_by]
    unioned = union_all(
        df.select(*group_cols, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    counts = [
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return unioned.groupBy(*group_cols).agg(*counts)


def column_values(
    df: DataFrame,
    column: ColumnOrName,
    order_by: Column | str = "count(*)",
    ascending: bool = False,
    max_records: int | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Return each distinct `value` with its `n_records`, sorted by the `order_by` aggregate, then value, nulls last."""
    filtered = df if where is None else df.where(to_expression(where))
    value_counts = filtered.groupBy(to_column(column).alias("value")).agg(
        count("*").alias("n_records"), to_expression(order_by).alias("_order")
    )
    direction = asc_nulls_last if ascending else desc_nulls_last
    ordered = value_counts.orderBy(direction("_order"), asc_nulls_last("value"))
    return (ordered if max_records is None else ordered.limit(max_records)).drop(
        "_order"
    )


def bucket_histogram(
    df: DataFrame,
    column: ColumnOrName,
    min_value: Bound,
    max_value: Bound,
    num_buckets: Column | int,
) -> DataFrame:
    """Count the rows per equal-width `bucket`, numbered from 1; 0 is the underflow and n + 1 the overflow.

    Lower bounds are inclusive. With literal bounds and bucket count, integers and decimals are compared exactly.
    """
    bucket = width_bucket(
        column, lit(min_value), lit(max_value), lit(num_buckets)
    ).cast("int")
    if not any(
        isinstance(argument, Column) for argument in (min_value, max_value, num_buckets)
    ):
        if num_buckets < 1 or min_value >= max_value:
            raise ValueError(
                "a histogram needs at least one bucket and min_value below max_value"
            )
        data_type = df.select(column).schema[0].dataType
        if isinstance(data_type, DecimalType | IntegralType):
            low = Decimal(str(min_value))
            high = Decimal(str(max_value))
            bucket = exact_bucket(
                column, low, high, num_buckets, scale=getattr(data_type, "scale", 0)
            )
    return count_by(df, bucket.alias("bucket"))


def distance_summary(
    df: DataFrame,
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
    group_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the count and min, mean and max haversine distance per group, ignoring rows with a null coordinate."""
    with_distance = df.withColumn(
        "_distance", haversine_distance(lat1, lon1, lat2, lon2, unit)
    )
    summary = with_distance.groupBy(*group_by).agg(
        count("_distance").alias("n_records"),
        F.min("_distance").alias(f"min_{unit}"),
        avg("_distance").alias(f"mean_{unit}"),
        F.max("_distance").alias(f"max_{unit}"),
    )
    return summary.where("n_records > 0")


def url_host_counts(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Count the rows per `host` in a URL column."""
    return count_by(df, url_host(column).alias("host"))


def url_path_counts(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Count the rows per `path` in a URL column."""
    return count_by(df, url_path(column).alias("path"))


def url_parameter_counts(
    df: DataFrame, column: ColumnOrName, names: Sequence[str]
) -> DataFrame:
    """Count the rows per `parameter_name` and `value` for the given URL query parameters in a single scan."""
    exploded = df.withColumn("parameter_name", explode(lit(list(names))))
    return count_by(
        exploded,
        "parameter_name",
        url_parameter(column, col("parameter_name")).alias("value"),
    )
