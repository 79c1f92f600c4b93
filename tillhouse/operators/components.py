"""Connected components: groups of rows that are transitively linked by shared values.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in the length of the longest chain. The small-star
step is extended to resolve all links within one block of a shuffle partition.

Throughout this module, a link is a row (node, parent) with parent < node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tillhouse.operators.joins import salted_lookup_join
from tillhouse.storage.scratch import materialize

# A task contracts this many links at a time, which bounds its memory use regardless of partition size.
LINKS_PER_BLOCK = 1_000_000


def shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (a, b) that connect all rows with the same non-null value.

    Each node is linked to the smallest node with that value, so a value shared by n rows produces n - 1 edges.
    """
    node_values = df.select(
        col(node_col).alias("a"), col(value_col).alias("_value")
    ).where("_value is not null")
    min_nodes = (
        node_values.groupBy("_value")
        .agg(F.min("a").alias("b"), F.max("a").alias("_last"))
        .where("b < _last")
    )
    return (
        salted_lookup_join(node_values, min_nodes.drop("_last"), "_value", ["a"])
        .where("a != b")
        .select("a", "b")
    )


def connected_components(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label each `node` with the minimum id in its `component`, given edges (a, b) between integer ids.

    The result omits isolated nodes and the minimum node of each component.
    """
    links = edges.where("a != b").select(
        greatest("a", "b").cast("bigint").alias("node"),
        least("a", "b").cast("bigint").alias("parent"),
    )
    while True:
        links = materialize(_small_star(links, links_per_block))
        if _has_converged(links):
            return links.withColumnRenamed("parent", "component")
        links = _large_star(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum parent, if it has one."""
    min_parents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparent = salted_lookup_join(
        links, min_parents, "parent", ["node"], "left"
    )
    return with_grandparent.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(links: DataFrame, links_per_block: int) -> DataFrame:
    """Repartition links by node and point each node at the minimum node reachable within its block."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def contract(block: list[np.ndarray]) -> pa.RecordBatch:
        ids, endpoints = np.unique(np.hstack(block), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(compressed := root[root], root):
                root = compressed
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        has_parent = root != np.arange(len(ids))
        return pa.record_batch(
            {"node": ids[has_parent], "parent": ids[root[has_parent]]}
        )

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in filter(len, batches):
            pairs = np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            # Never split a node's links across blocks, or its parents might never be merged.
            if size >= links_per_block and pairs[0, 0] != block[-1][0, -1]:
                yield contract(block)
                block, size = [], 0
            block.append(pairs)
            size += len(batch)
        if block:
            yield contract(block)

    # A block emits one link per node, so also contracting before the shuffle reduces skew from high-degree nodes.
    schema = "node bigint, parent bigint"
    partitioned = (
        links.mapInArrow(contract_blocks, schema)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return partitioned.mapInArrow(contract_blocks, schema)


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one link."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.where("has_parent = 1 and links > 1").isEmpty()
