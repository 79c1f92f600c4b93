"""Row generators: number series, date spines and row expansion."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    explode,
    least,
    lit,
    sequence,
)

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.functions.dates import (
    MONTHS_PER_DATEPART,
    periods_between,
    utc_add,
    utc_day,
)
from tillhouse.session import get_shuffle_partitions

ROWS_PER_CHUNK = 10_000


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate a `generated_number` column from 1 to `upper_bound`, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"a series needs a positive length, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(spark: SparkSession, datepart: str, start: date, end: date) -> DataFrame:
    """Generate `date_<datepart>` in steps of one `datepart` from `start`, stopping before the period containing `end`.

    Date inputs produce dates for steps of a day or longer; otherwise the output is timestamps. Naive datetimes
    are treated as UTC.
    """
    start_utc = _to_utc(start)
    steps = generate_series(spark, periods_between(datepart, start_utc, _to_utc(end)))
    timestamp = utc_add(datepart, col("generated_number") - 1, lit(start_utc))
    as_date = not isinstance(start, datetime) and datepart in (
        "day",
        "week",
        *MONTHS_PER_DATEPART,
    )
    return steps.select(
        (utc_day(timestamp) if as_date else timestamp).alias(f"date_{datepart}")
    )


def date_spine_from_column(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Generate one row per day from the minimum to the maximum date in `column`, inclusive, for each group."""
    bounds = df.groupBy(*group_by).agg(
        F.min(column).alias("_first"), F.max(column).alias("_last")
    )
    offsets = bounds.withColumn(
        "_offset", explode(sequence(lit(0), date_diff("_last", "_first")))
    )
    return offsets.select(*group_by, date_add("_first", "_offset").alias(column))


def expand_rows(
    df: DataFrame,
    count: ColumnOrName,
    output_col: str = "generated_number",
    chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Repeat each row `count` times, numbered from 1. A null, zero or negative count produces no rows.

    Only rows with a count above `chunk` are shuffled; the rest are exploded within their partition. On a stored
    table, the second scan for these large counts skips nearly every file.
    """
    total = to_column(count).cast("bigint")
    unchunked = df.where(total.between(1, chunk)).withColumn(
        output_col, explode(sequence(lit(1), total))
    )
    return unchunked.unionByName(
        expand_in_chunks(df.where(total > chunk), count, output_col, chunk)
    )


def expand_in_chunks(
    df: DataFrame,
    count: ColumnOrName,
    output_col: str = "generated_number",
    chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Repeat rows like `expand_rows`, using one scan and one shuffle that distributes each row's chunks across tasks."""
    total = to_column(count).cast("bigint")
    chunks = df.where(total >= 1).withColumn(
        "_from", explode(sequence(lit(1), total, lit(chunk)))
    )
    numbers = sequence("_from", least(total, col("_from") + (chunk - 1)))
    partitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return partitioned.withColumn(output_col, explode(numbers)).drop("_from")


def _to_utc(value: date) -> datetime:
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
