"""Uniqueness and foreign key checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.summaries import count_by


def check_unique(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return each duplicated non-null value as `unique_field`, with its row count in `n_records`."""
    values = df.select(to_column(column).alias("unique_field")).where(
        "unique_field is not null"
    )
    return check_unique_combination(values, ["unique_field"])


def check_unique_combination(
    df: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each duplicated combination of values. Nulls compare equal."""
    return count_by(df, *columns).where("n_records > 1")


def check_relationships(
    df: DataFrame, column: ColumnOrName, to: DataFrame, field: ColumnOrName
) -> DataFrame:
    """Return orphaned rows, whose non-null `column` (copied to `from_field`) has no matching `field` in `to`."""
    child_rows = df.withColumn("from_field", to_column(column)).where(
        "from_field is not null"
    )
    parent_keys = to.select(to_column(field).alias("from_field")).distinct()
    return lookup_join(child_rows, parent_keys, "from_field", "left_anti")


def check_relationships_where(
    df: DataFrame,
    column: ColumnOrName,
    to: DataFrame,
    field: ColumnOrName,
    from_condition: Column | str = "true",
    to_condition: Column | str = "true",
) -> DataFrame:
    """Run the foreign key check after filtering each table by its condition."""
    return check_relationships(
        df.where(from_condition), column, to.where(to_condition), field
    )
