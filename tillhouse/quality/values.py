"""Checks on a column's values and their distribution. The value is reported as `value_field`."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.summaries import count_by
from tillhouse.storage.scratch import materialize


def check_accepted_values(
    df: DataFrame, column: ColumnOrName, values: Iterable[Any]
) -> DataFrame:
    """Return each non-null value that is not in `values`, with its `n_records`."""
    return _value_counts(df, column).where(
        isnotnull("value_field") & ~col("value_field").isin(*values)
    )


def check_not_accepted_values(
    df: DataFrame, column: ColumnOrName, values: Iterable[Any]
) -> DataFrame:
    """Return each of the disallowed `values` that occurs in the column."""
    return (
        _value_counts(df, column)
        .where(col("value_field").isin(*values))
        .select("value_field")
    )


def check_value_distribution(
    df: DataFrame,
    column: ColumnOrName,
    bounds: Mapping[Any, tuple[float, float]],
    group_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return values whose `row_share` within their group is outside their inclusive (min, max) bounds.

    Values not in `bounds` must never occur, and a listed value with no rows is checked with a share of 0.
    Nulls count towards the group's size but are not reported.
    """
    value = col("value_field")
    counts = materialize(
        count_by(df, *group_by, to_column(column).alias("value_field"))
    )
    counts = counts.select(
        struct(*counts.columns[:-2]).alias("_group"), value, "n_records"
    )
    totals = counts.groupBy("_group").agg(F.sum("n_records").alias("_total"))
    zero_counts = totals.select("_group", explode(lit(list(bounds))), lit(0))
    all_counts = (
        counts.union(zero_counts)
        .groupBy("_group", value)
        .agg(F.sum("n_records").alias("n_records"))
    )

    share = col("n_records") / col("_total")
    is_valid = value.isNull()
    for expected_value, (min_share, max_share) in bounds.items():
        is_valid |= (value == expected_value) & share.between(min_share, max_share)
    failures = lookup_join(all_counts, totals, "_group").where(~is_valid)
    return failures.select("_group.*", value, "n_records", share.alias("row_share"))


def _value_counts(df: DataFrame, column: ColumnOrName) -> DataFrame:
    return count_by(df, to_column(column).alias("value_field"))
