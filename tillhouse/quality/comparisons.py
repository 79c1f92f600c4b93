"""Checks that compare two tables. Each uses a union and one aggregation, so it is null-safe and needs no join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullifzero, when
from pyspark.sql.types import FractionalType

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.columns import exact_column
from tillhouse.operators.projection import columns_except
from tillhouse.operators.summaries import count_rows_per_table


def compare_row_counts(
    a: DataFrame, b: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return each group's row counts as `count_a` and `count_b`, with null where a table lacks the group."""
    tables = {"count_a": a, "count_b": b}
    return count_rows_per_table(tables, group_by).withColumns(
        {name: nullifzero(name) for name in tables}
    )


def check_equal_rowcount(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return every group with the absolute difference between its row counts.

    `diff_count` is null for a group present in only one table; `strict_diff_count` treats the missing count as 0.
    """
    return compare_row_counts(a, b, group_by).withColumns(
        {
            "diff_count": F.abs(col("count_a") - col("count_b")),
            "strict_diff_count": F.abs(or_zero("count_a") - or_zero("count_b")),
        }
    )


def check_fewer_rows_than(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return every group with its row count delta: 0 if `a` has fewer rows than `b`, else the excess (at least 1).

    `row_count_delta` is 0 for a group present in only one table; `strict_delta` treats the missing count as 0.
    """

    def compute_delta(count_a: Column, count_b: Column) -> Column:
        return when(count_a >= count_b, greatest(count_a - count_b, lit(1))).otherwise(
            0
        )

    return compare_row_counts(a, b, group_by).withColumns(
        {
            "row_count_delta": compute_delta(col("count_a"), col("count_b")),
            "strict_delta": compute_delta(or_zero("count_a"), or_zero("count_b")),
        }
    )


def check_cardinality_equality(
    a: DataFrame,
    column: str,
    b: DataFrame,
    field: str,
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Return the (value, `num_rows`) pairs present in only one table, labelled by `side`."""
    counts = compare_row_counts(a, b.select(col(field).alias(column)), [column]).where(
        "not count_a <=> count_b"
    )
    count_cols = [col("count_a").alias(sides[0]), col("count_b").alias(sides[1])]
    mismatches = counts.unpivot(column, count_cols, "side", "num_rows").where(
        "num_rows is not null"
    )
    return mismatches.select("side", column, "num_rows")


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """The distinct rows that only one table has, tagged as a_minus_b or b_minus_a in `which_diff`.

    Columns match by name. A `precision` above 0 is the number of decimal places at which fractions compare.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give either compare_columns or exclude_columns, not both")
    columns = list(compare_columns) or columns_except(a, exclude_columns)
    unmatched = columns_except(a, [*exclude_columns, *b.columns]) + columns_except(
        b, [*exclude_columns, *a.columns]
    )
    if unmatched and not compare_columns:
        raise ValueError(f"only one table has the columns {unmatched}")

    def normalize(df: DataFrame) -> DataFrame:
        selected = df.select([exact_column(name) for name in columns])
        fractional_cols = [
            field.name
            for field in selected.schema
            if precision and isinstance(field.dataType, FractionalType)
        ]
        return selected.withColumns(
            {name: F.round(exact_column(name), precision) for name in fractional_cols}
        )

    mismatches = compare_row_counts(normalize(a), normalize(b), columns).where(
        "count_a is null or count_b is null"
    )
    side = when(col("count_b").isNull(), "a_minus_b").otherwise("b_minus_a")
    return mismatches.select(side.alias("which_diff"), *map(exact_column, columns))
