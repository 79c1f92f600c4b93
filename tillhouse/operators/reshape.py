"""Pivot and unpivot between long and wide formats."""

import operator
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    collect_list,
    count_distinct,
    ilike,
    like,
    lit,
    map_from_entries,
    rlike,
    struct,
    sum_distinct,
    try_divide,
    when,
)

from tillhouse.functions.columns import ColumnOrName, exact_column, to_column
from tillhouse.functions.text import safe_identifier
from tillhouse.operators.projection import columns_except

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": like,
    "ilike": ilike,
    "rlike": rlike,
}
_DISTINCT_AGGREGATES = {
    "count": count_distinct,
    "sum": sum_distinct,
    "avg": lambda col: try_divide(sum_distinct(col), count_distinct(col)),
    "min": F.min,
    "max": F.max,
}


def build_pivot_aggregates(
    column: ColumnOrName,
    values: Iterable[Any],
    *,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value: Any = 1,
    else_value: Any = 0,
    distinct: bool = False,
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per pivot value. Several such lists can share one `.agg()` call.

    Each expression aggregates `then_value` for rows where `column <cmp> value` is true and `else_value` for
    the others; both can be literals or columns. `agg` names any Spark SQL aggregate function.
    By default, each expression counts matching rows and returns 0 rather than null if there are none.
    """
    if cmp not in _COMPARISONS:
        raise ValueError(f"cmp must be one of {list(_COMPARISONS)}, not {cmp!r}")
    if distinct and agg not in _DISTINCT_AGGREGATES:
        raise ValueError(
            f"distinct works with {sorted(_DISTINCT_AGGREGATES)}, not with {agg!r}"
        )
    aggregates = []
    for value in values:
        matches = _COMPARISONS[cmp](to_column(column), lit(value))
        case_expr = when(matches, lit(then_value)).otherwise(lit(else_value))
        aggregate = (
            _DISTINCT_AGGREGATES[agg](case_expr)
            if distinct
            else call_function(agg, case_expr)
        )
        name = f"{prefix}{value}{suffix}"
        aggregates.append(
            aggregate.alias(safe_identifier(name) if slug_names else name)
        )
    return aggregates


def pivot(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    column: ColumnOrName,
    values: Iterable[Any],
    **options: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per value. `options` are passed to `build_pivot_aggregates`."""
    aggregates = build_pivot_aggregates(column, values, **options)
    return (
        df.groupBy(*group_by).agg(*aggregates)
        if aggregates
        else df.select(*group_by).distinct()
    )


def get_pivot_values(df: DataFrame, column: ColumnOrName) -> list[Any]:
    """Return a column's sorted distinct non-null values. They define the pivot schema, so all are collected."""
    return sorted(value for (value,) in df.select(column).dropna().distinct().collect())


def long_to_wide(
    df: DataFrame,
    group_by: Sequence[str],
    name_col: str,
    value_col: str,
    fill_value: Any = 0,
) -> DataFrame:
    """Pivot to one column per name in `name_col`. `df` must have one value per group and non-null name.

    Unlike `pivot`, this does not test every row against every name: it builds one map per group and projects it.
    """
    maps = df.groupBy(*group_by).agg(
        map_from_entries(collect_list(struct(name_col, value_col))).alias("_cells")
    )
    lookup = F.col("_cells")
    default = lit(fill_value)
    return maps.select(
        *group_by,
        *[
            coalesce(lookup[name], default).alias(name)
            for name in get_pivot_values(df, name_col)
        ],
    )


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column in a single scan, keeping null values.

    `exclude` lists the identifier columns to keep as they are, and `remove` lists the columns to drop.
    """
    identifiers = [exact_column(name) for name in exclude]
    fields = columns_except(df, [*exclude, *remove])
    if not fields:
        null_columns = [
            lit(None).cast("string").alias(field_name),
            lit(None).cast(cast_to).alias(value_name),
        ]
        return df.select(*identifiers, *null_columns).where(lit(False))
    values = [exact_column(name).cast(cast_to).alias(name) for name in fields]
    return df.unpivot(identifiers, values, field_name, value_name)
