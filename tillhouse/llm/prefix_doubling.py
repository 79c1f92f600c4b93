"""Suffix sorting by distributed prefix doubling, with discarding (Manber and Myers 1993; Dementiev et al. 2008).

At level k, two suffixes share a rank if their first 2^k symbols are equal. Level k + 1 is computed by pairing each
rank with the one 2^k positions ahead, then sorting and reranking the pairs. A suffix is discarded once its rank is
unique or its prefix reaches the length the caller needs, so each level is smaller than the previous one.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from tillhouse.llm.arrays import Batches, columns, chunk_by_rows, run_bounds
from tillhouse.llm.hashing import mix64
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

SPLIT_SIZE = 2048
SUFFIX_SCHEMA = "doc_id bigint, rank bigint, position int, reach int, levels int"

_ROWS_AT_ONCE = 250_000
_SLOT_BITS = 40
_NEIGHBOURHOOD_BITS = 5


def find_tied_suffixes(
    suffixes: DataFrame, share_size: int = SPLIT_SIZE
) -> Iterator[DataFrame]:
    """Yield one materialized DataFrame per level, starting at 0, that includes every suffix with a non-unique rank.

    The input has one row per document and `position`, with the symbol as its `rank`. Prefixes are compared up to
    `reach` symbols; `levels` is passed through unchanged.

    The range partitioning key includes document and position to avoid skew, so even a prefix that covers a third
    of the corpus is spread across many tasks. A tie group that is large, or may cross a partition boundary, cannot
    be ranked by its start offset. It gets a negative rank hashed from its rank pair instead.

    Each suffix also gets a bucket key, `venue`, that co-locates it with its ties. The key is derived from the
    document and position block of one group member, so consecutive suffixes of a repeated passage usually share it.
    A group with a negative rank has negative keys, and may be salted into buckets of about `share_size` suffixes.
    """
    tied, offset = _sort_and_rerank(suffixes, ["rank"], share_size), 1
    yield tied
    position_window = Window.partitionBy("doc_id").orderBy("position")
    while not tied.where(col("reach") >= 2 * offset).isEmpty():
        # If the doubled prefix is tied, so are all suffixes inside it, and its second half is `offset` rows ahead.
        lead_columns = {
            f"next_{name}": lead(name, offset).over(position_window)
            for name in ("rank", "position")
        }
        can_double = (col("next_position") == col("position") + offset) & (
            col("reach") >= 2 * offset
        )
        pairs = (
            tied.drop("venue")
            .withColumns(lead_columns)
            .where(can_double)
            .drop("next_position")
        )
        tied, offset = (
            _sort_and_rerank(pairs, ["rank", "next_rank"], share_size),
            2 * offset,
        )
        yield tied


def _sort_and_rerank(
    suffixes: DataFrame, keys: list[str], share_size: int
) -> DataFrame:
    partitioned = suffixes.repartitionByRange(
        get_shuffle_partitions(suffixes.sparkSession), *keys, "doc_id", "position"
    )
    rerank = partial(_rerank, keys, share_size)
    return materialize(
        partitioned.sortWithinPartitions(*keys).mapInArrow(
            rerank, f"{SUFFIX_SCHEMA}, venue bigint"
        )
    )


def _rerank(keys: list[str], share_size: int, batches: Batches) -> Batches:
    base_rank = TaskContext.get().partitionId() << _SLOT_BITS
    for chunk in chunk_by_rows(batches, _ROWS_AT_ONCE):
        key_columns = columns(chunk, *keys)
        bounds = run_bounds(*key_columns)
        starts, sizes = bounds[:-1], np.diff(bounds)
        needs_hash = sizes > share_size
        needs_hash[[0, -1]] = True
        group_ranks = base_rank + starts
        hashes = reduce(
            lambda acc, key: mix64(acc + key[starts[needs_hash]].view(np.uint64)),
            key_columns,
            np.uint64(0),
        )
        group_ranks[needs_hash] = ~(hashes >> 1).view(np.int64)

        keep_mask = needs_hash | (sizes > 1)
        tied, sizes = chunk.filter(np.repeat(keep_mask, sizes)), sizes[keep_mask]
        rank = np.repeat(group_ranks[keep_mask], sizes)
        bucket = _assign_buckets(tied, sizes, share_size)
        passthrough = {name: tied[name] for name in ("position", "reach", "levels")}
        yield pa.record_batch(
            {
                "doc_id": tied["doc_id"],
                "rank": rank,
                **passthrough,
                "venue": bucket ^ (rank >> 63),
            }
        )
        base_rank += len(chunk)


def _assign_buckets(
    tied: pa.RecordBatch, sizes: np.ndarray, share_size: int
) -> np.ndarray:
    doc_ids, positions = (
        column.astype(np.uint64) for column in columns(tied, "doc_id", "position")
    )
    doc_hashes = mix64(doc_ids)
    base_buckets = np.minimum.reduceat(
        doc_hashes + (positions >> _NEIGHBOURHOOD_BITS), np.cumsum(sizes) - sizes
    )
    salts = doc_hashes % np.repeat(-(-sizes // share_size), sizes).astype(np.uint64)
    return (
        (np.repeat(base_buckets, sizes) + mix64(salts)) & ((1 << _SLOT_BITS) - 1)
    ).view(np.int64)
