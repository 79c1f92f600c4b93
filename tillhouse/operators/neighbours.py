"""Pair each row with its successor, without sorting a whole group in one task.

A plain `lead` window sends a group, or an ungrouped table, to one task. Here the rows are range-partitioned into
slices of similar size using sampled boundaries, and the window runs within each slice. Each boundary is the first
row of its slice, so the successor of a slice's last row is the next boundary and no second pass is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.series import expand_in_chunks
from tillhouse.session import get_shuffle_partitions

SLICES_PER_PARTITION = 8
MAX_SLICES = 4096


def consecutive_pairs(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Return each row's partition and sort columns, with the next row's sort columns in the struct `next`.

    Each group is sorted ascending with nulls first, and `next` is null for its last row. `where` filters the
    resulting pairs. `df` may be read twice and must be deterministic.
    """
    columns = [*partition_by, *order_by]
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    # Duplicates cannot be split across slices, so collapse them into one row with a count.
    distinct_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    boundaries = _sample_boundaries(distinct_df, columns, num_slices - 1)
    sliced = _with_slice_id(distinct_df, struct(*columns), boundaries, num_slices)

    next_boundary = get(boundaries, "_slice")
    in_group = next_boundary.isNotNull()
    for name in partition_by:
        in_group &= next_boundary[name].eqNullSafe(col(name))
    next_slice_start = when(
        in_group, struct(*[next_boundary[name].alias(name) for name in order_by])
    )
    sort_key = struct(*order_by)
    next_in_slice = lead(sort_key).over(
        Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
    )

    successors = array(
        struct(
            coalesce("_within", next_slice_start).alias("next"),
            lit(1).cast("bigint").alias("_pairs"),
        ),
        struct(sort_key.alias("next"), (col("_copies") - 1).alias("_pairs")),
    )
    pairs = sliced.withColumn("_within", next_in_slice).select(
        *columns, successors.alias("_successors")
    )
    pairs = pairs.select(*columns, inline("_successors"))
    filtered = pairs if where is None else pairs.where(where)
    return expand_in_chunks(filtered, "_pairs").select(*columns, "next")


def _sample_boundaries(
    distinct_df: DataFrame, columns: Sequence[str], limit: int
) -> Column:
    """Sample at most `limit` rows into a sorted array. Sampling is hash-based, so it is deterministic."""
    sample = distinct_df.orderBy(xxhash64(*distinct_df.columns), *columns).limit(limit)
    return sample.agg(sort_array(collect_list(struct(*columns)))).scalar()


def _with_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Column, num_slices: int
) -> DataFrame:
    """Add `_slice`, the number of boundaries <= `sort_key`, using a binary search unrolled into projections."""
    slice_id = col("_slice")
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate = slice_id + (1 << bit)
        df = df.withColumn(
            "_slice",
            when(get(boundaries, candidate - 1) <= sort_key, candidate).otherwise(
                slice_id
            ),
        )
    return df
