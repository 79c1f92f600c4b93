"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.session import get_shuffle_partitions

ROWS_PER_SALT = 128
HOT_KEYS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key. `how` is inner, left, left_semi or left_anti.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits skewed partitions across tasks.
    It skips this skew join optimization when either side is already partitioned by the join key, for example
    after deduplication, or when a later step would reuse the join's partitioning. Joining on an equivalent
    expression that is opaque to the optimizer prevents both cases.
    """
    parent_keys = {
        key: f"_parent_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        _hide_from_optimizer(key) == _hide_from_optimizer(parent_key)
        for key, parent_key in parent_keys.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(parent_keys), conditions, how).drop(
        *parent_keys.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup_join` that detects hot keys by row count and salts them, regardless of session settings.

    Spark detects skew by compressed size, so it misses hot keys whose rows are nearly identical. Here those
    rows are salted by a hash of the `salt_by` columns, and the matching `lookup_df` rows are replicated for
    each salt. The join key of `df` is read twice, so it should be cheap to compute.
    """
    key_hash = xxhash64(col(on).cast("string"))
    max_salts = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hot_keys = broadcast(find_hot_keys(df, key_hash, ROWS_PER_SALT))
    num_salts = least(ceil(coalesce("_rows", lit(1)) / ROWS_PER_SALT), lit(max_salts))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    salted_df = add_salt(df, pmod(xxhash64(*salt_by), num_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted_df, replicated_lookup, [on, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: Column, min_rows: int) -> DataFrame:
    """Return the most frequent values of `key` with more than `min_rows` rows, as `_hot_key` and `_rows`.

    The result is capped at four keys per shuffle partition, so it can be broadcast regardless of the size of
    `df`. It still includes every such key that would fill a quarter of an average partition.
    """
    counts = (
        df.groupBy(key.alias("_hot_key"))
        .agg(count("*").alias("_rows"))
        .where(col("_rows") > min_rows)
    )
    max_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return counts.orderBy(desc("_rows"), "_hot_key").limit(max_keys)


def _hide_from_optimizer(key: str) -> Column:
    """Return an expression that always equals the key, but that the optimizer does not recognise as the key."""
    return greatest(key, key)
