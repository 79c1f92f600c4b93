"""Near-duplicate detection for embeddings: a similarity join on spherical-cap filters with exact cosine verification.

Each vector is assigned to every filter it passes, and vectors within a filter are compared by matrix multiplication.
Pairs are never materialized: each comparison emits a vector's link count and one edge for connected components.
A pair is counted only in the lowest-numbered filter that its vectors share.

Skew is handled in three ways. Identical vectors are deduplicated before the search. Oversized filters are split
into tiles. Finally, in a dense cluster (the `crowd` column), whose members lie within half the threshold angle of
one centre, all pairs are linked by the triangle inequality, so members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    columns,
    chunk_by_rows,
    iter_sorted_groups,
)
from tillhouse.llm.cap_filters import CapFilters, FilterPlan, unit
from tillhouse.llm.documents import deduplicate_by_id
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize, releasing_shuffles

MIN_COSINE = 0.95
MISS_RATE = 0.001
TILE_SIZE = 256

# Number of distinct vectors sampled to detect dense clusters. Clustering saves comparisons without losing links.
CLUSTER_SAMPLE_SIZE = 2048
_MIN_SAMPLED_CLUSTER_SIZE = 4
_NO_CLUSTER = -1
_VECTOR_BATCH_SIZE = 256

Centres = list[tuple[int, np.ndarray]]


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    tile_size: int = TILE_SIZE,
    crowd_sample: int = CLUSTER_SAMPLE_SIZE,
) -> DataFrame:
    """Group near-duplicate embeddings, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    `component_id` is the minimum id in the connected component, and `kept` is true only for that id.

    Pairs below `min_cosine` are never linked. The false negative rate is about `miss_rate` at the threshold,
    much lower for more similar pairs, and zero for identical vectors. An `embedding` that is null, empty or all
    zeros, or has a null or non-finite element, is never linked. Vectors of different dimensions are never linked.

    Rows with a null id are dropped. For duplicate ids, the minimum vector is used.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    rows_with_id = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").where(
        "vec_id is not null"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    content_hash = when(
        is_valid, array(xxhash64("embedding"), xxhash64(size("embedding"), "embedding"))
    )
    vectors = deduplicate_by_id(rows_with_id).withColumn("content", content_hash)

    with releasing_shuffles(embeddings.sparkSession):
        by_content = vectors.where("content is not null").groupBy("content")
        aggs = (
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        nodes = materialize(by_content.agg(*aggs))
        assigned = materialize(
            _assign_clusters_and_filters(nodes, min_cosine, miss_rate, crowd_sample)
        )
        edges = materialize(
            _build_filter_edges(assigned, min_cosine, tile_size).unionByName(
                _build_cluster_edges(assigned)
            )
        )
        components = connected_components(edges.selectExpr("node as a", "hub as b"))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = (
        nodes.drop("embedding")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
    )
    component_id = coalesce("component", "node", "vec_id")
    return salted_lookup_join(
        vectors.drop("embedding"), node_stats, "content", ["vec_id"], "left"
    ).select(
        "vec_id",
        expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _assign_clusters_and_filters(
    nodes: DataFrame, min_cosine: float, miss_rate: float, crowd_sample: int
) -> DataFrame:
    """Add each node's cluster id (`crowd`) and the `filters` it passes."""
    dim_counts = nodes.groupBy(size("embedding")).count().collect()
    plans = {
        dim: FilterPlan.tuned(dim, count, min_cosine, miss_rate)
        for dim, count in dim_counts
    }
    crowd_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    sample = (
        nodes.orderBy(xxhash64("node"))
        .limit(crowd_sample)
        .select("embedding")
        .toArrow()
    )
    centres = list(
        enumerate(
            _find_cluster_centres(sample["embedding"].combine_chunks(), crowd_cosine)
        )
    )

    repartitioned = nodes.drop("content").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    schema = f"{repartitioned.schema.toDDL()}, crowd bigint, filters array<bigint>"
    return repartitioned.mapInArrow(
        partial(_assign_vector_batches, plans, centres, crowd_cosine), schema
    )


def _find_cluster_centres(
    sample: pa.Array, crowd_cosine: float
) -> Iterator[np.ndarray]:
    for _, vectors in _unit_vectors(sample):
        is_neighbour = vectors @ vectors.T >= crowd_cosine
        unassigned = np.ones(len(vectors), bool)
        for leader in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
            members = is_neighbour[leader] & unassigned
            if unassigned[leader] and members.sum() >= _MIN_SAMPLED_CLUSTER_SIZE:
                unassigned &= ~members
                yield unit(vectors[members].sum(axis=0))


def _assign_vector_batches(
    plans: dict[int, FilterPlan],
    centres: Centres,
    crowd_cosine: float,
    batches: Batches,
) -> Batches:
    filters_by_dim = {dim: CapFilters(plan) for dim, plan in plans.items()}
    chunks = (
        batch.slice(i, _VECTOR_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), _VECTOR_BATCH_SIZE)
    )
    for chunk in chunks:
        for rows, vectors in _unit_vectors(chunk["embedding"]):
            cluster_ids = np.full(len(rows), _NO_CLUSTER)
            for cluster_id, centre in reversed(centres):
                if len(centre) == vectors.shape[1]:
                    cluster_ids[vectors @ centre >= crowd_cosine] = cluster_id
            filter_ids = filters_by_dim[vectors.shape[1]].passed(vectors).to_lists()
            yield chunk.take(rows).append_column(
                "crowd", pa.array(cluster_ids)
            ).append_column("filters", filter_ids)


def _build_filter_edges(
    nodes: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Build (`node`, `links`, `hub`) edges per tile. Vectors are shuffled only to filters with a candidate match."""
    assignments = _assign_blocks(
        nodes.select("node", "crowd", explode("filters").alias("filter")), tile_size
    )
    exploded = (
        nodes.drop("filters")
        .join(assignments, "node")
        .select("*", posexplode("seats").alias("before", "seat"))
    )
    block_pairs = exploded.withColumn(
        "partner", explode(sequence(lit(0), F.col("seat.partners") - 1))
    )
    tiles = block_pairs.select(
        *("node", "copies", "crowd", "embedding", "seat.filter", "seat.block"),
        least("seat.block", "partner").alias("low"),
        greatest("seat.block", "partner").alias("high"),
        F.slice("seats.filter", 1, "before").alias("earlier"),
    )
    tile_key = "filter", "low", "high"
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_key
    ).sortWithinPartitions(*tile_key)

    def verify_tiles(batches: Batches) -> Batches:
        edges = (
            batch
            for tile in iter_sorted_groups(batches, *tile_key)
            for batch in _verify_tile(tile, min_cosine)
        )
        return chunk_by_rows(edges, _VECTOR_BATCH_SIZE)

    return sorted_tiles.mapInArrow(
        verify_tiles, "node bigint, links bigint, hub bigint"
    )


def _assign_blocks(members: DataFrame, tile_size: int) -> DataFrame:
    """Return each node's sorted block assignments (`seats`) as (`filter`, `block`, `partners`) structs.

    `partners` is the number of blocks to compare against. The last blocks of a filter are reserved for its
    largest cluster and are not compared with each other.
    """
    cluster_sizes = (
        members.where(F.col("crowd") != _NO_CLUSTER).groupBy("filter", "crowd").count()
    )
    largest_clusters = cluster_sizes.groupBy("filter").agg(
        F.max(struct("count", "crowd")).alias("largest")
    )
    filter_sizes = (
        members.groupBy("filter")
        .count()
        .where("count > 1")
        .join(largest_clusters, "filter", "left")
    )
    max_cluster_size = coalesce("largest.count", lit(0))
    layouts = filter_sizes.select(
        "filter",
        F.col("largest.crowd").alias("largest"),
        ceil(max_cluster_size / tile_size).alias("crowd_blocks"),
        ceil((F.col("count") - max_cluster_size) / tile_size).alias("other_blocks"),
    )
    with_layout = salted_lookup_join(
        members, layouts.where("other_blocks > 0"), "filter", ["node"]
    )

    in_largest = F.col("crowd") == F.col("largest")
    other_blocks = F.col("other_blocks")
    node_hash = xxhash64("node")
    block = when(in_largest, other_blocks + pmod(node_hash, "crowd_blocks")).otherwise(
        pmod(node_hash, other_blocks)
    )
    num_paired_blocks = when(in_largest, other_blocks).otherwise(
        other_blocks + F.col("crowd_blocks")
    )
    assignment = struct(
        "filter", block.alias("block"), num_paired_blocks.alias("partners")
    )
    return with_layout.groupBy("node").agg(
        sort_array(collect_list(assignment)).alias("seats")
    )


def _verify_tile(tile: pa.RecordBatch, min_cosine: float) -> Batches:
    for rows, vectors in _unit_vectors(tile["embedding"]):
        is_match = vectors @ vectors.T >= min_cosine
        if np.count_nonzero(is_match) <= len(rows):
            continue
        nodes, copies, cluster_ids, blocks = (
            col[rows] for col in columns(tile, "node", "copies", "crowd", "block")
        )
        is_match &= (cluster_ids[:, None] != cluster_ids) | (cluster_ids == _NO_CLUSTER)
        if tile["low"][0] != tile["high"][0]:
            is_match &= blocks[:, None] != blocks
        is_match = np.triu(
            is_match
            & ~_pairwise_overlaps(RaggedArray.of_lists(tile["earlier"]).take(rows)),
            1,
        )
        adjacency = is_match | is_match.T
        labels = nodes
        while (
            labels
            > (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        ).any():
            labels = min_labels
        if (has_edge := adjacency.any(axis=1)).any():
            yield pa.record_batch(
                {
                    "node": nodes[has_edge],
                    "links": adjacency[has_edge] @ copies,
                    "hub": labels[has_edge],
                }
            )


def _pairwise_overlaps(sets: RaggedArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of rows that share at least one value."""
    distinct_values, value_indices = np.unique(sets.values, return_inverse=True)
    incidence = np.zeros((len(sets), len(distinct_values)), np.float32)
    incidence[sets.owners, value_indices] = 1
    return incidence @ incidence.T > 0


def _build_cluster_edges(nodes: DataFrame) -> DataFrame:
    members = nodes.where(F.col("crowd") != _NO_CLUSTER).select(
        "node", "copies", "crowd"
    )
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    clusters = broadcast(
        members.groupBy("crowd").agg(
            F.sum("copies").alias("size"), F.min("node").alias("hub")
        )
    )
    return members.join(clusters, "crowd").select(
        "node", expr("size - copies").alias("links"), "hub"
    )


def _unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and matrix of unit vectors."""
    vectors = RaggedArray.of_lists(embeddings)
    dims = vectors.lengths
    for dim in sorted(set(dims.tolist())):
        rows = np.flatnonzero(dims == dim)
        values = (
            vectors.values if len(rows) == len(vectors) else vectors.take(rows).values
        )
        yield rows, unit(values.reshape(-1, dim))
