"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tillhouse.functions.columns import ColumnOrName, exact_column
from tillhouse.operators.sieve import KeyViolationFilter


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. The predicates are pushed down to the scan."""
    for key in keys:
        df = df.where(col(key).isNotNull())
    return df


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the first row of each key in the given order.

    Spark applies the window group limit before and after the shuffle, so each task shuffles only one row per
    key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    few_repeats: bool = False,
) -> DataFrame:
    """Return the latest row for each non-null key, ordering by `version_cols` descending with nulls last.

    With `few_repeats`, rows known to be unique on the first key column skip the sort and shuffle. The result
    is the same, but `df` is read three times and must be deterministic.
    """
    keyed_df = drop_null_keys(df, keys)
    latest_first = [desc_nulls_last(name) for name in version_cols]
    if not few_repeats:
        return deduplicate(keyed_df, keys, latest_first)
    key_filter = KeyViolationFilter(keys[0], keyed_df)
    return key_filter.cleared(keyed_df).unionByName(
        deduplicate(key_filter.suspects(keyed_df), keys, latest_first)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in a table that has no version column.

    Duplicates are ranked by all columns descending, so unlike `dropDuplicates` the result is deterministic
    across runs and task retries.
    """
    return deduplicate(
        df, keys, [exact_column(name).desc_nulls_last() for name in df.columns]
    )
