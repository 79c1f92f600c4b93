"""Near-duplicate detection with SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r / 2 intersect.
Each distinct fingerprint therefore emits all variants in its ball, the variants are shuffled, and fingerprints
that share a variant are connected. There are no false negatives.

A ball of radius 2 has 2,081 variants, too many to shuffle as individual rows. Variants are instead partitioned
by cell, a hash bucket computed by XOR-folding their 64 bits. One (cell, fingerprint) row represents all variants
of a fingerprint in that cell, and the receiving task expands them. With 12 cell bits, a ball takes 79 rows.
"""

import math
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    columns,
    run_bounds,
    iter_sorted_groups,
    chunk_by_text_bytes,
)
from tillhouse.llm.documents import (
    select_text_bytes,
    has_duplicate_ids,
    exclude_documents,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import salted_lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Target cell size, which determines the number of cells. A task holds one cell in memory at a time.
VARIANTS_PER_CELL = 1 << 20
MIN_CELL_BITS = 12

_SHINGLE_BATCH_SIZE = 1 << 15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates, so a tie gives 0. A text shorter than `shingle_words` is a single
    shingle, and a text with no words has fingerprint 0.
    """

    def hash_texts(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            values = [
                _compute_simhash(text, shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    return select_text_bytes(docs).mapInArrow(
        hash_texts, "doc_id bigint, fingerprint bigint"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    variants_per_cell: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` in each connected component, to materialized fingerprints.

    Fingerprints are deduplicated before the search, so exact duplicates cost no more than a single document.
    """
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _links(unique_fingerprints, max_distance, variants_per_cell)
    )
    component_id = coalesce("component", "node").alias("component_id")
    component_lookup = unique_fingerprints.join(components, "node", "left").select(
        "fingerprint", component_id
    )
    return salted_lookup_join(fingerprints, component_lookup, "fingerprint", ["doc_id"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` per row, connecting fingerprints within `max_distance` bits.

    Null, empty and whitespace-only texts all have fingerprint 0 and so form one group. Duplicate input rows are
    preserved in the output.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by `doc_id` and then text, with all its columns."""
    duplicates = near_duplicate_groups(docs, shingle_words, max_distance).where(
        "doc_id != component_id"
    )
    canonical_docs = exclude_documents(docs, materialize(duplicates.select("doc_id")))
    if not has_duplicate_ids(canonical_docs):
        return canonical_docs
    records = canonical_docs.select("doc_id", struct("*").alias("record"))
    return deduplicate(records, ["doc_id"], ["record.text"]).select("record.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(SEED)
    )
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


class _HammingBall:
    """The XOR masks that generate a fingerprint's variants, grouped by their XOR offset from its cell."""

    def __init__(self, radius: int, fingerprint_count: int, variants_per_cell: int):
        bit_combinations = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self.cell_bits = max(
            MIN_CELL_BITS,
            (fingerprint_count * len(masks) // variants_per_cell).bit_length(),
        )
        cell_offsets = self.cell_of(masks)
        self.moves, counts = np.unique(cell_offsets, return_counts=True)
        self._flips = RaggedArray.of_lengths(masks[np.argsort(cell_offsets)], counts)

    def cell_of(self, values: np.ndarray) -> np.ndarray:
        folded = reduce(
            np.bitwise_xor, (values >> shift for shift in range(0, 64, self.cell_bits))
        )
        return (folded & ((1 << self.cell_bits) - 1)).astype(np.int64)

    def flips_into(self, cells: np.ndarray, fingerprints: np.ndarray) -> RaggedArray:
        """Return the XOR masks that map each fingerprint to its variants in the given cell."""
        return self._flips.take(
            np.searchsorted(self.moves, cells ^ self.cell_of(fingerprints))
        )


def _links(
    unique_fingerprints: DataFrame, max_distance: int, variants_per_cell: int
) -> DataFrame:
    """Return verified edges (a, b) that give the same connected components as all pairs within `max_distance`."""
    ball = _HammingBall(
        math.ceil(max_distance / 2), unique_fingerprints.count(), variants_per_cell
    )
    parts = (
        shiftrightunsigned("fingerprint", shift)
        for shift in range(0, 64, ball.cell_bits)
    )
    base_cell = reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        (1 << ball.cell_bits) - 1
    )

    # Both stages fan out their input, so the partition count must not be derived from the input size.
    num_partitions = get_shuffle_partitions(unique_fingerprints.sparkSession)
    repartitioned = unique_fingerprints.repartition(
        num_partitions, "fingerprint"
    ).withColumn("home", base_cell)
    exploded = repartitioned.withColumn("move", explode(lit(ball.moves)))
    variants = exploded.select(
        col("home").bitwiseXOR(col("move")).alias("cell"), "fingerprint", "node"
    )
    by_cell = variants.repartition(num_partitions, "cell").sortWithinPartitions("cell")
    pairs = by_cell.mapInArrow(
        partial(_find_collisions, ball, max_distance // 2),
        "a bigint, b bigint, difference bigint",
    )
    return (
        pairs.distinct().where(bit_count("difference") <= max_distance).select("a", "b")
    )


def _find_collisions(
    ball: _HammingBall, inner_radius: int, batches: Batches
) -> Batches:
    """Yield candidate pairs linking fingerprints that share a variant to a single hub, instead of all pairs.

    The hub is chosen within `inner_radius` of the variant whenever possible. It is then within the distance
    threshold of all the others, even when the threshold is odd and the ball radius was rounded up.
    """
    for group in iter_sorted_groups(batches, "cell"):
        cells, signed, nodes = columns(group, "cell", "fingerprint", "node")
        fingerprints = signed.view(np.uint64)
        masks = ball.flips_into(cells, fingerprints)
        variants = np.repeat(fingerprints, masks.lengths) ^ masks.values
        sorted_variants = np.sort(variants)
        shared_variants = sorted_variants[1:][
            sorted_variants[1:] == sorted_variants[:-1]
        ]
        if not len(shared_variants):
            continue
        collisions = (
            pc.indices_nonzero(pc.is_in(variants, pa.array(shared_variants)))
            .to_numpy()
            .astype(np.int64)
        )
        rows = np.searchsorted(masks.offsets, collisions, "right") - 1
        order = np.lexsort(
            (
                nodes[rows],
                np.bitwise_count(masks.values[collisions]) > inner_radius,
                variants[collisions],
            )
        )
        rows = rows[order]
        bounds = run_bounds(variants[collisions][order])
        hubs = np.repeat(rows[bounds[:-1]], np.diff(bounds))
        a, b = np.divmod(
            np.unique((rows * len(group) + hubs)[rows != hubs]), len(group)
        )
        yield pa.record_batch(
            {"a": nodes[a], "b": nodes[b], "difference": signed[a] ^ signed[b]}
        )
