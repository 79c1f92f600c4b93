"""Checks that compare consecutive rows in sort order and scale to groups of any size."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    timestamp_add,
    try_add,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.functions.text import safe_identifier
from tillhouse.operators.neighbours import consecutive_pairs
from tillhouse.operators.series import expand_rows
from tillhouse.storage.scratch import materialize

# How a range's upper bound must compare with the next range's lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: float = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return gaps and duplicates: values that are not one step after the preceding value, `previous_<column>`.

    The step is `interval`, in `datepart` units for dates and timestamps. Nulls are ignored.
    """
    values = df.select(*group_by, col(column).alias("_value")).where(
        "_value is not null"
    )
    if interval == 1 and isinstance(values.schema["_value"].dataType, IntegralType):
        failures = _find_gaps_between_runs(values, group_by)
    else:
        failures = _find_gaps_between_neighbours(values, group_by, interval, datepart)
    previous_col = safe_identifier(f"previous_{column}")
    return failures.select(
        *group_by, col("_value").alias(column), col("_previous").alias(previous_col)
    )


def check_exclusive_ranges(
    df: DataFrame,
    lower: ColumnOrName,
    upper: ColumnOrName,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    identify_by: Sequence[str] = (),
) -> DataFrame:
    """Return ranges that are empty, have a null bound, or violate `gaps` against the next range in their partition.

    `identify_by` columns are included in the output and break ties between ranges with equal bounds.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {list(GAP_RULES)}, not {gaps!r}")
    bounds = [
        to_column(lower).alias("lower_bound"),
        to_column(upper).alias("upper_bound"),
    ]
    ranges = df.select(*identify_by, *partition_by, *bounds)
    start = col("lower_bound")
    end = col("upper_bound")
    next_start = col("next.lower_bound")
    has_valid_length = start <= end if zero_length_range_allowed else start < end
    is_valid = has_valid_length & (
        col("next").isNull() | GAP_RULES[gaps](end, next_start)
    )
    order_by = ["lower_bound", "upper_bound", *identify_by]
    failures = consecutive_pairs(
        ranges, order_by, partition_by, where=~is_valid.eqNullSafe(True)
    )
    return failures.select(*ranges.columns, next_start.alias("next_lower_bound"))


def _find_gaps_between_neighbours(
    values: DataFrame, group_by: Sequence[str], interval: float, datepart: str | None
) -> DataFrame:
    value = col("_value")
    next_value = col("next._value")
    expected = (
        timestamp_add(datepart, lit(interval), value)
        if datepart
        else try_add(value, lit(interval))
    )
    is_out_of_sequence = next_value.isNotNull() & ~next_value.eqNullSafe(expected)
    pairs = consecutive_pairs(values, ["_value"], group_by, where=is_out_of_sequence)
    return pairs.select(*group_by, next_value, value.alias("_previous"))


def _find_gaps_between_runs(ids: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Find gaps and duplicates in integers that should increment by 1, sorting only the contiguous runs' boundaries.

    Each id emits a marker at id + 1. A run starts at an id with no marker and ends at a marker with no id.
    """
    value = col("_value")
    markers = ids.select(
        *group_by,
        posexplode(array(value, try_add(value, lit(1)))).alias("_is_mark", "_value"),
    )
    value_counts = markers.groupBy(*group_by, value).agg(
        F.sum(1 - col("_is_mark")).alias("_rows"), F.max("_is_mark").alias("_marked")
    )
    candidates = materialize(value_counts.where("_rows != 1 or _marked = 0"))

    run_boundaries = candidates.where(
        "_value is not null and (_rows = 0 or _marked = 0)"
    )
    is_gap_start = expr("_rows = 0 and next is not null")
    gaps = consecutive_pairs(
        run_boundaries, ["_value", "_rows"], group_by, where=is_gap_start
    )
    duplicates = expand_rows(candidates, col("_rows") - 1)
    return gaps.select(
        *group_by, "next._value", (value - 1).alias("_previous")
    ).unionByName(duplicates.select(*group_by, value, value.alias("_previous")))
