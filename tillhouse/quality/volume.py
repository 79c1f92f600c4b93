"""Volume checks on total and daily row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, when

from tillhouse.operators.series import date_spine_from_column
from tillhouse.quality.rows import is_out_of_range
from tillhouse.storage.scratch import materialize

RowBound = Column | int | None


def validate_row_count(
    df: DataFrame, min_rows: RowBound = None, max_rows: RowBound = None
) -> DataFrame:
    """Return one row with the row count, the inclusive bounds and an `ok` flag. Bounds may be scalar subqueries."""
    bounds = {
        "min_rows": lit(min_rows).cast("bigint"),
        "max_rows": lit(max_rows).cast("bigint"),
    }
    summary = df.agg(count("*").alias("row_count")).withColumns(bounds)
    out_of_range = is_out_of_range("row_count", col("min_rows"), col("max_rows"))
    return summary.withColumn("ok", ~out_of_range.eqNullSafe(True))


def check_row_count(
    df: DataFrame, min_rows: RowBound = None, max_rows: RowBound = None
) -> DataFrame:
    """Return the row count and bounds if the count is out of range, otherwise an empty DataFrame."""
    return validate_row_count(df, min_rows, max_rows).where("not ok").drop("ok")


def validate_daily_volume(
    df: DataFrame,
    date_col: str,
    group_by: Sequence[str] = (),
    baseline_days: int = 28,
    tolerance: float = 2,
) -> DataFrame:
    """Return each day in the date range with its `row_count`, trailing-average `baseline` and `verdict`.

    A day is missing if it has no rows, and low or high if it is off its baseline by more than a factor of `tolerance`.
    """
    counts = materialize(
        df.groupBy(*group_by, date_col).agg(
            count("*").alias("rows"), lit(0).alias("days")
        )
    )
    date_spine = date_spine_from_column(counts, date_col, group_by).withColumns(
        {"rows": lit(0), "days": lit(1)}
    )
    # Explode each day's counts to the later days whose baseline includes it, which avoids a global sort.
    exploded = counts.unionByName(date_spine).withColumn(
        "age", explode(sequence(lit(0), lit(baseline_days)))
    )
    is_same_day = col("age") == 0
    totals = exploded.groupBy(*group_by, date_add(date_col, "age").alias(date_col)).agg(
        F.sum(when(is_same_day, col("rows"))).alias("row_count"),
        F.sum(when(is_same_day, col("days"))).alias("in_calendar"),
        F.sum(when(~is_same_day, col("rows"))).alias("earlier_rows"),
        F.sum(when(~is_same_day, col("days"))).alias("earlier_days"),
    )
    row_count = col("row_count")
    baseline = when(
        col("earlier_days") == baseline_days, col("earlier_rows") / baseline_days
    )
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("ok")
    )
    daily_counts = totals.where("in_calendar = 1")
    return daily_counts.select(
        *group_by,
        date_col,
        row_count,
        baseline.alias("baseline"),
        status.alias("verdict")
    )
