"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard number
and the shard weight. Adding a shard or raising its weight therefore only moves records into that shard, and
setting a weight to zero only moves records out of that shard. Only DataFrame functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    floor,
    log,
    row_number,
    struct,
    transform,
)

from tillhouse.functions.columns import ColumnOrName, exact_column, to_column
from tillhouse.llm.documents import deterministic_uniform
from tillhouse.operators.literals import literal_array
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.tables import PARQUET_OPTIONS

SLICES_PER_PARTITION = 8


def rendezvous_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the shard number for a key. Shard i receives a share of the keys proportional to `weights[i]`.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    key_str = to_column(key).cast("string")

    def score_shard(shard: Column) -> Column:
        return struct(
            (
                shard["weight"] / -log(deterministic_uniform(key_str, shard["number"]))
            ).alias("bid"),
            shard["number"],
        )

    shards = literal_array(enumerate(map(float, weights)), "number int, weight double")
    return array_max(transform(shards, score_shard))["number"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position within its shard in a deterministic random order.

    To avoid numbering a whole shard in one task, the order is split into slices, each offset by the cumulative
    row count of the preceding slices. Slots do not depend on the number of slices.

    Rows with duplicate or null keys share a shard but get distinct slots. For heavily skewed keys, pass columns
    that distinguish their rows in `spread_by`. Existing `shard` and `slot` columns are replaced, and all others
    pass through unchanged. Empty input produces empty output. `df` is read twice.
    """
    shard = rendezvous_shard(exact_column(key), weights)
    num_slices = math.ceil(
        SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        * max(weights)
        / sum(weights)
    )
    identity_columns = [exact_column(name).cast("string") for name in (key, *spread_by)]
    assigned = df.select(
        struct(*map(exact_column, df.drop("shard", "slot").columns)).alias("record"),
        shard.alias("shard"),
        deterministic_uniform(*identity_columns).alias("draw"),
        array(*identity_columns).alias("identity"),
    ).withColumn("slice", floor(col("draw") * num_slices))

    # Small enough to broadcast: one row per shard and slice, regardless of input size.
    slice_counts = assigned.groupBy("shard", "slice").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    slice_offsets = broadcast(
        slice_counts.select("shard", "slice", preceding_count.alias("earlier"))
    )

    index_in_slice = (
        row_number().over(
            Window.partitionBy("shard", "slice").orderBy("draw", "identity")
        )
        - 1
    )
    numbered = assigned.withColumn("place", index_in_slice).join(
        slice_offsets, ["shard", "slice"], "left"
    )
    return numbered.select(
        "record.*", "shard", (col("earlier") + col("place")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new path, partitioned by shard, with files and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy="shard")
