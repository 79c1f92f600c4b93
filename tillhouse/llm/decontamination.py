"""Benchmark decontamination using a size-partitioned MinHash containment search.

Plain MinHash estimates Jaccard similarity, which is tiny between a short item and a long document. As in LSH
Ensemble (Zhu et al. 2016), items are therefore partitioned by size and each partition is searched separately:
documents are split into blocks of shingles, with longer blocks for larger items, and each block is MinHashed.

If a document contains a fraction t of an item's q shingles, then for each hash function the item's MinHash
collides with that of one of the document's b-shingle blocks with probability at least t * q / (q + b), wherever
the shared shingles occur. A single collision produces a candidate pair, and every candidate is verified exactly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, octet_length, pmod, xxhash64

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    ranges,
    gather_slices,
    chunk_by_text_bytes,
)
from tillhouse.llm.documents import select_texts
from tillhouse.llm.hashing import TokenizedTexts, ngram_hashes
from tillhouse.operators.unions import union_all
from tillhouse.storage.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

HASH_FUNCTIONS = 64
# False negative rate for an item exactly at the containment threshold.
MISS_RATE = 1e-6

# Larger benchmarks are indexed in shards of about this size, with one corpus scan per shard.
MAX_INDEX_BYTES = 64 << 20

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, containment double"
_SIGNATURE_BYTES = 12 * HASH_FUNCTIONS
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 31, size=HASH_FUNCTIONS, dtype=np.uint32) * 2
    + 1
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `containment`) for each pair with containment of at least `min_containment`.

    Containment is the fraction of an item's shingles found in the document. `benchmark` must have an integer
    `item_id` and a `text` column. Tokens are lowercased runs of letters and digits, so matching ignores case,
    punctuation and line breaks. Null texts, texts with fewer than `shingle_words` words and items with a null id
    never match. Duplicate rows produce duplicate matches.

    The index is broadcast in shards of bounded size, so the documents are never shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, not {min_containment}"
        )
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text")).toDF(
        "item_id", "text"
    )
    (index_bytes,) = items.agg(F.sum(octet_length("text") + _SIGNATURE_BYTES)).first()
    num_shards = math.ceil((index_bytes or 1) / max_index_bytes)

    def search_shard(shard_id: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(shard_items, min_containment, shingle_words)
        )
        search = partial(_search_index, index, min_containment, shingle_words)
        matches = materialize(select_texts(docs).mapInArrow(search, _MATCHES_SCHEMA))
        index.unpersist()
        return matches

    return union_all(map(search_shard, range(num_shards)))


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched item count `n_items` and maximum `containment` per row of `docs`."""
    match_stats = matches.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        F.max("containment").alias("containment"),
    )
    report = (
        select_texts(docs)
        .select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0)
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def _shingle_hashes(tokens: TokenizedTexts, shingle_words: int) -> RaggedArray:
    shingles = ngram_hashes(tokens.hashes, shingle_words)
    return RaggedArray(shingles.values.astype(np.uint32), shingles.offsets)


def _shingle_set(tokens: list[bytes], shingle_words: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(tokens[shift:] for shift in range(shingle_words)), strict=False))


def _build_index(
    items: pa.Table, min_containment: float, shingle_words: int
) -> tuple[pa.Table, dict[int, tuple]]:
    """Return the items and a map of block length to (sorted MinHash values, item rows, single-hash Bloom filter)."""
    shingles = _shingle_hashes(
        TokenizedTexts(items["text"].combine_chunks()), shingle_words
    )
    rows, sizes = np.unique(
        np.unique(shingles.owners << 32 | shingles.values) >> 32, return_counts=True
    )
    if not len(rows):
        return items, {}
    minima = [
        np.minimum.reduceat(shingles.values * multiplier, shingles.offsets[rows])
        for multiplier in _MULTIPLIERS
    ]
    signatures = np.stack(minima, axis=1)

    min_collision_prob = 1 - MISS_RATE ** (1 / HASH_FUNCTIONS)
    max_block_lengths = np.maximum(
        sizes * (min_containment / min_collision_prob - 1), 1
    )
    block_lengths = 1 << np.log2(max_block_lengths).astype(np.int64)
    partitions = {}
    for length in np.unique(block_lengths).tolist():
        in_partition = block_lengths == length
        minhashes = signatures[in_partition].ravel()
        order = np.argsort(minhashes)
        bloom_filter = np.zeros(1 << min(len(minhashes).bit_length() + 6, 24), bool)
        bloom_filter[minhashes & (len(bloom_filter) - 1)] = True
        partitions[length] = (
            minhashes[order],
            rows[in_partition][order // HASH_FUNCTIONS],
            bloom_filter,
        )
    return items, partitions


def _search_index(
    index: Broadcast, min_containment: float, shingle_words: int, batches: Batches
) -> Batches:
    items, partitions = index.value
    for chunk in chunk_by_text_bytes(batches):
        doc_tokens = TokenizedTexts(chunk["text"])
        doc_rows, item_rows = _find_candidate_pairs(
            _shingle_hashes(doc_tokens, shingle_words), partitions
        )
        if not len(doc_rows):
            continue
        distinct_items, item_indices = np.unique(item_rows, return_inverse=True)
        item_tokens = TokenizedTexts(
            items["text"].take(distinct_items).combine_chunks()
        )
        item_shingles = [
            _shingle_set(item_tokens.of_text(row), shingle_words)
            for row in range(len(distinct_items))
        ]
        doc_shingles = {
            row: _shingle_set(doc_tokens.of_text(row), shingle_words)
            for row in set(doc_rows)
        }
        pairs = zip(doc_rows, item_indices, strict=True)
        scores = np.array(
            [
                len(item_shingles[item] & doc_shingles[doc]) / len(item_shingles[item])
                for doc, item in pairs
            ]
        )
        ids = {
            "doc_id": chunk["doc_id"].take(doc_rows),
            "item_id": items["item_id"].take(item_rows).combine_chunks(),
        }
        yield pa.record_batch({**ids, "containment": scores}).filter(
            scores >= min_containment
        )


def _find_candidate_pairs(
    shingles: RaggedArray, partitions: dict[int, tuple]
) -> np.ndarray:
    """Return the distinct (document row, item row) pairs that share a MinHash value."""
    pairs = [np.empty((2, 0), np.int64)]
    for length, signatures, doc_rows in _block_signatures(shingles, sorted(partitions)):
        minhashes, item_rows, bloom_filter = partitions[length]
        probes = signatures.ravel()
        bloom_hits = np.flatnonzero(bloom_filter.take(probes & (len(bloom_filter) - 1)))
        starts, ends = (
            np.searchsorted(minhashes, probes[bloom_hits], side)
            for side in ("left", "right")
        )
        matches = gather_slices(item_rows, starts, ends - starts)
        pairs.append(
            np.stack(
                [doc_rows[bloom_hits[matches.owners] // HASH_FUNCTIONS], matches.values]
            )
        )
    return np.unique(np.hstack(pairs), axis=1)


def _block_signatures(
    shingles: RaggedArray, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (block length, block signatures, document rows). Longer blocks are built by merging shorter ones."""
    sub_blocks, sub_block_length = shingles, 1
    for length in lengths:
        step = length // sub_block_length
        block_counts = -(-sub_blocks.lengths // step)
        doc_rows = np.repeat(np.arange(len(sub_blocks)), block_counts)
        starts = sub_blocks.offsets[doc_rows] + ranges(0, block_counts) * step
        # One column per block. Each document's last block is padded by repeating its last element.
        height = min(step, sub_blocks.lengths.max(initial=1))
        blocks = sub_blocks.values[
            np.minimum(
                starts + np.arange(height)[:, None],
                sub_blocks.offsets[doc_rows + 1] - 1,
            )
        ]
        if sub_blocks is shingles:
            signatures = np.stack(
                [(blocks * multiplier).min(axis=0) for multiplier in _MULTIPLIERS],
                axis=1,
            )
        else:
            signatures = blocks.min(axis=0)
        yield length, signatures, doc_rows
        sub_blocks = RaggedArray.of_lengths(signatures, block_counts)
        sub_block_length = length
