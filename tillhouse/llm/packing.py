"""Pack documents into training sequences of several lengths (based on hierarchical packing, Yao et al. 2025).

1. Route: split each document into full context windows and assign the remainder to the smallest tier that fits it.
2. Pack: process tiers from longest to shortest, starting each sequence with the longest pending piece.
3. Fill: fill the remaining capacity with best-fit pieces from shorter tiers. Split a piece only if none fits.
4. Balance: batch sequences of the same tier and similar attention cost into steps, balanced across devices.

Documents are hash-partitioned into pools of a few megabytes, each tokenized and packed independently. This takes
one shuffle, mixes the sources, and makes the result independent of the input partitioning.
"""

import math
import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray, gather_slices
from tillhouse.llm.documents import deduplicate_by_id, select_texts
from tillhouse.llm.tokenizing import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

POOL_BYTES = 4 << 20
POOLS_PER_TASK = 16

_BYTES_PER_ROW = 64
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, sequence_id bigint, offset bigint, "
    "tier bigint, step_id bigint, device bigint, token_ids binary, doc_tokens bigint"
)


@dataclass(frozen=True)
class PackingLayout:
    """Sequence length tiers and device count per training step. The longest tier is the per-device token budget.

    Sequences in the longest tier may end with up to `max_gap` padding tokens to avoid splitting a piece. Shorter
    tiers are filled exactly. Where possible, splits avoid creating pieces shorter than `min_piece`.
    """

    tiers: Sequence[int] = (128, 256, 512, 1024)
    devices: int = 8
    max_gap: int = 4
    min_piece: int = 16

    def __post_init__(self) -> None:
        if min(
            *self.tiers, self.devices, self.min_piece
        ) < 1 or not 0 <= self.max_gap < max(self.tiers, default=0):
            raise ValueError(
                f"sizes must be positive and the gap smaller than the longest tier: {self}"
            )


class _Piece(NamedTuple):
    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    layout: PackingLayout | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences. Return one row per piece.

    Each piece has `doc_id`, `start`, `length`, `token_ids` (little-endian uint32) and `doc_tokens`, the document's
    total token count. It is placed at `offset` in sequence `sequence_id`, which has capacity `tier` and is
    processed by `device` in step `step_id`. Sequence and step IDs are not contiguous. Only the last sequence of
    a pool can have more padding than the layout allows.

    Null or empty text is encoded as the single token `end_id`. For duplicate `doc_id`s, the lexicographically
    smallest text is used. Pieces of equal length are ordered by `doc_id`.

    `tokenizer_file` defaults to `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
    Only the driver needs access to the file.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    sc = docs.sparkSession.sparkContext
    texts = deduplicate_by_id(select_texts(docs))
    (total_bytes,) = texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    num_waves = math.ceil(num_pools / POOLS_PER_TASK / sc.defaultParallelism)
    pooled = texts.withColumn("pool", pmod(xxhash64("doc_id"), num_pools).cast("int"))
    partitioned = pooled.repartitionById(
        min(num_pools, num_waves * sc.defaultParallelism), "pool"
    )
    tokenizer_broadcast, encoder = (
        sc.broadcast(tokenizer_path.read_text(encoding="utf-8")),
        None,
    )

    def pack(pool: pa.Table) -> pa.Table:
        # A task processes one pool at a time, but reuses the encoder and its word cache across pools.
        nonlocal encoder
        encoder = encoder or Encoder(tokenizer_broadcast.value)
        return _pack_pool(
            pool.sort_by("doc_id"), encoder, end_id, layout or PackingLayout()
        )

    return partitioned.groupBy("pool").applyInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded `token_ids` and the `piece_lengths` for its attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        sorted_pieces["token_ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    by_sequence = pieces.groupBy("sequence_id", "tier", "step_id", "device")
    return by_sequence.agg(
        token_ids.alias("token_ids"), sorted_pieces["length"].alias("piece_lengths")
    )


def _pack_pool(
    pool: pa.Table, encoder: Encoder, end_id: int, layout: PackingLayout
) -> pa.Table:
    ids = encoder.encode(pool["text"].combine_chunks())
    # Arrow would otherwise retain the memory of its freed hash tables, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    tokens = RaggedArray.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )
    assignments = np.array(
        list(_assign_to_devices(_pack_tiers(tokens.lengths.tolist(), layout), layout))
    )
    length, row, start, sequence, offset, tier, step, device = assignments.T
    base_id = pool["pool"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row),
            "start": start,
            "length": length,
            "sequence_id": base_id + sequence,
            "offset": offset,
            "tier": tier,
            "step_id": base_id + step,
            "device": device,
            "token_ids": gather_slices(
                tokens.values, tokens.offsets[row] + start, length
            ).to_binary(),
            "doc_tokens": tokens.lengths[row],
        }
    )


def _pack_tiers(
    doc_lengths: list[int], layout: PackingLayout
) -> dict[int, list[list[_Piece]]]:
    """Return the packed sequences for each tier. All tiers share one queue of pending pieces, sorted by length."""
    tiers = sorted(layout.tiers)
    max_length = tiers[-1]
    pending = sorted(
        _Piece(min(max_length, length - start), row, start)
        for row, length in enumerate(doc_lengths)
        for start in range(0, length, max_length)
    )
    sequences = {tier: [] for tier in tiers}
    while pending:
        pieces = [pending.pop()]
        tier = tiers[bisect_left(tiers, pieces[0].length)]
        gap = tier - pieces[0].length
        max_gap = layout.max_gap if tier == max_length else 0
        while pending and gap > max_gap:
            pieces.append(_pop_best_fit_piece(pending, gap, layout.min_piece, max_gap))
            gap -= pieces[-1].length
        sequences[tier].append(pieces)
    return sequences


def _pop_best_fit_piece(
    pending: list[_Piece], gap: int, min_piece: int, max_gap: int
) -> _Piece:
    """Pop a piece that fills the gap, else the longest that leaves at least `min_piece` free, else split one."""

    def count_up_to(length: int) -> int:
        return bisect_left(pending, (length + 1,))

    num_fitting = count_up_to(gap)
    if num_fitting == len(pending) or (
        num_fitting and pending[num_fitting - 1].length >= gap - max_gap
    ):
        return pending.pop(num_fitting - 1)
    if num_with_headroom := count_up_to(gap - min_piece):
        return pending.pop(num_with_headroom - 1)
    to_split = pending.pop(min(count_up_to(gap + min_piece - 1), len(pending) - 1))
    insort(pending, _Piece(to_split.length - gap, to_split.row, to_split.start + gap))
    return to_split._replace(length=gap)


def _assign_to_devices(
    sequences: dict[int, list[list[_Piece]]], layout: PackingLayout
) -> Iterator[tuple[int, ...]]:
    """Yield each piece with its sequence, offset, tier, step and device, assigning devices in snake order by cost."""
    sequence_id, step = 0, -1
    for tier, tier_sequences in sequences.items():
        sequences_per_step = layout.devices * (max(layout.tiers) // tier)
        by_cost = sorted(
            tier_sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
        )
        for rank, pieces in enumerate(by_cost):
            step += rank % sequences_per_step == 0
            round_index, slot = divmod(rank % sequences_per_step, layout.devices)
            offset = 0
            for piece in pieces:
                yield *piece, sequence_id, offset, tier, step, (
                    layout.devices - 1 - slot if round_index % 2 else slot
                )
                offset += piece.length
            sequence_id += 1
