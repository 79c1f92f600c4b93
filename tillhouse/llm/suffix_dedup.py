"""Exact substring deduplication (Lee et al. 2022) using suffix sorting.

1. Texts are segmented into phrases, about four per window, so that identical windows are segmented identically.
2. Prefix doubling sorts the suffixes of the phrase sequence. A window can be a duplicate only if the suffix at
   the start of its core is still tied at the depth of that core.
3. Windows in each group of tied suffixes are compared byte for byte to find the exact bounds of each duplicate.

The result matches that of a byte-level suffix array while using a twentieth of the rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    getbit,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substring,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    columns,
    ranges,
    chunk_by_rows,
    run_bounds,
    gather_slices,
    chunk_by_text_bytes,
)
from tillhouse.llm.documents import select_text_bytes, digest, deduplicate_by_id
from tillhouse.llm.phrases import PhraseSegmentation
from tillhouse.llm.prefix_doubling import SPLIT_SIZE, SUFFIX_SCHEMA, find_tied_suffixes
from tillhouse.operators.unions import union_all
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize, releasing_shuffles

WINDOW_BYTES = 100

_STRETCHES_AT_ONCE = 10_000
_BATCH_BYTES = 1 << 19
_MAX_MERGED_BYTES = 4096


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, split_size: int = SPLIT_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` byte ranges (start, end) and the `kept` bytes per document.

    A byte is removed if it is part of a `window`-byte substring that also occurs earlier, either in a document
    with a smaller id or at a lower offset in the same one, including overlaps. Substrings never span documents and
    are matched against the original input. A range can end mid-character, so `kept` may not be valid UTF-8.

    Null text is treated as empty. For duplicate `doc_id` values, the text that sorts first is used.
    """
    if window < 2:
        raise ValueError(f"a window needs at least 2 bytes, not {window}")
    texts = deduplicate_by_id(select_text_bytes(docs))
    with releasing_shuffles(docs.sparkSession):
        repeated_ranges = materialize(_find_repeated_ranges(texts, window, split_size))
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return texts.join(repeated_ranges, "doc_id", "left").mapInArrow(
        _remove_byte_ranges, schema
    )


def _find_repeated_ranges(texts: DataFrame, window: int, split_size: int) -> DataFrame:
    """Return the duplicate byte `ranges` for each document that has any. Ranges may overlap."""
    suffixes = texts.mapInArrow(partial(_phrase_suffixes, window), SUFFIX_SCHEMA)
    cores = union_all(
        tied.where(getbit("levels", lit(level)) == 1).withColumn("level", lit(level))
        for level, tied in enumerate(find_tied_suffixes(suffixes, split_size))
    )
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    by_document = cores.repartition(num_partitions, "doc_id").groupBy("doc_id")
    ties = by_document.agg(
        collect_list(struct("position", "level", "venue")).alias("ties")
    )
    spans = texts.join(ties, "doc_id").mapInArrow(
        partial(_extract_tied_spans, window),
        "venue bigint, doc_id bigint, start bigint, text binary",
    )
    groups = spans.repartition(num_partitions, "venue").sortWithinPartitions("venue")
    compared = materialize(
        groups.mapInArrow(
            partial(_compare_windows, window),
            "doc_id bigint, start bigint, end bigint, text binary",
        )
    )
    resolved = compared.where("text is null").drop("text")
    duplicates = resolved.unionByName(
        _compare_across_partitions(compared.where("text is not null"), window)
    )
    return (
        duplicates.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("ranges"))
    )


def _phrase_suffixes(window: int, batches: Batches) -> Batches:
    for chunk in chunk_by_text_bytes(batches):
        rows, phrases = PhraseSegmentation(chunk["text"], window).phrases()
        yield pa.record_batch({"doc_id": chunk["doc_id"].take(rows), **phrases})


def _extract_tied_spans(window: int, batches: Batches) -> Batches:
    """Yield the bytes of windows with tied cores, merging adjacent ones that share a shuffle key (`venue`)."""
    for chunk in chunk_by_text_bytes(batches):
        segmentation = PhraseSegmentation(chunk["text"], window)
        ties = _flatten(chunk["ties"])
        core_keys = _core_key(
            segmentation.rows, segmentation.positions, segmentation.levels
        )
        tied_indices = np.searchsorted(
            core_keys, _core_key(*columns(ties, "row", "position", "level"))
        )
        order = np.argsort(tied_indices)
        tied_indices, shuffle_keys = (
            tied_indices[order],
            ties["venue"].to_numpy()[order],
        )
        rows, starts = (
            segmentation.rows[tied_indices],
            segmentation.starts[tied_indices],
        )
        bounds = run_bounds(
            rows,
            shuffle_keys,
            tied_indices - np.arange(len(tied_indices)),
            starts // _MAX_MERGED_BYTES,
        )
        rows, starts, shuffle_keys = (
            column[bounds[:-1]] for column in (rows, starts, shuffle_keys)
        )
        ends = segmentation.ends[tied_indices[bounds[1:] - 1]] + window - 1
        text = gather_slices(
            segmentation.text.values,
            segmentation.text.offsets[rows] + starts,
            ends - starts,
        ).to_binary()
        yield pa.record_batch(
            {
                "venue": shuffle_keys,
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts,
                "text": text,
            }
        )


def _core_key(
    rows: np.ndarray, positions: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    return (rows << 31 | positions) << 5 | levels


def _compare_windows(window: int, batches: Batches) -> Batches:
    """Yield the ranges of duplicate windows within each chunk, plus unresolved ranges with their `text`.

    A window is unresolved if it is the first occurrence in its chunk but its group may extend to other chunks.
    """
    for chunk in chunk_by_text_bytes(
        chunk_by_rows(batches, _STRETCHES_AT_ONCE), _BATCH_BYTES
    ):
        boundary_keys = chunk["venue"][0].as_py(), chunk["venue"][-1].as_py()
        chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        shuffle_keys, starts = columns(chunk, "venue", "start")
        text = RaggedArray.of_bytes(chunk["text"])
        window_counts = text.lengths - window + 1
        positions = RaggedArray.of_lengths(
            ranges(text.offsets[:-1], window_counts), window_counts
        )
        contents = pa.py_buffer(
            sliding_window_view(text.values, window)[positions.values]
        )
        windows = pa.Array.from_buffers(
            pa.binary(window), len(positions.values), [None, contents]
        )
        # Dictionary indices are assigned in order of first occurrence, so a duplicate never raises the running max.
        is_duplicate = (
            np.diff(
                np.maximum.accumulate(windows.dictionary_encode().indices.to_numpy()),
                prepend=-1,
            )
            == 0
        )

        rows = positions.owners
        bounds = run_bounds(rows, is_duplicate)
        run_starts = bounds[:-1]
        lengths = np.diff(bounds) + window - 1
        is_unresolved = (
            ~is_duplicate[run_starts]
            & ((shuffle_keys < 0) | np.isin(shuffle_keys, boundary_keys))[
                rows[run_starts]
            ]
        )
        start = (
            starts[rows[run_starts]] + run_starts - positions.offsets[rows[run_starts]]
        )
        unresolved_text = gather_slices(
            text.values, positions.values[run_starts], lengths * is_unresolved
        ).to_binary()
        runs = {
            "doc_id": chunk["doc_id"].take(rows[run_starts]),
            "start": start,
            "end": start + lengths,
        }
        yield pa.record_batch(
            {**runs, "text": pc.if_else(is_unresolved, unresolved_text, None)}
        ).filter(is_unresolved | is_duplicate[run_starts])


def _compare_across_partitions(unresolved: DataFrame, window: int) -> DataFrame:
    """Return the ranges of unresolved windows after their first global occurrence. Input is deduplicated per chunk."""
    exploded = unresolved.withColumn(
        "shift", explode(sequence(lit(0), length("text") - window))
    )
    content_hash = digest(substring("text", col("shift") + 1, window)).alias("content")
    windows = exploded.select(
        content_hash, "doc_id", (col("start") + col("shift")).alias("start")
    )
    occurrence_number = row_number().over(
        Window.partitionBy("content").orderBy("doc_id", "start")
    )
    duplicates = windows.withColumn("turn", occurrence_number).where("turn > 1")
    return duplicates.select("doc_id", "start", (col("start") + window).alias("end"))


def _remove_byte_ranges(batches: Batches) -> Batches:
    for chunk in chunk_by_text_bytes(batches):
        text = RaggedArray.of_bytes(chunk["text"])
        rows, starts, ends = columns(_flatten(chunk["ranges"]), "row", "start", "end")
        # Sorting starts and ends separately preserves the gaps. The row prefix prevents merging across documents.
        starts = np.sort(rows << 32 | starts)
        ends = np.sort(rows << 32 | ends)
        is_new_range = starts > np.concatenate([[-1], ends])[:-1]
        (rows, starts), ends = np.divmod(starts[is_new_range], 1 << 32), ends[
            np.roll(is_new_range, -1)
        ] % (1 << 32)

        is_removed = np.zeros(len(text.values), bool)
        is_removed[ranges(text.offsets[rows] + starts, ends - starts)] = True
        removed_counts = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": text.lengths,
                "removed": RaggedArray.of_lengths(
                    spans, np.bincount(rows, minlength=len(chunk))
                ).to_lists(),
                "kept": RaggedArray.of_lengths(
                    text.values[~is_removed], text.lengths - removed_counts
                ).to_binary(),
            }
        )


def _flatten(lists: pa.Array) -> pa.RecordBatch:
    """Flatten lists of structs into a record batch, adding the parent list's index as `row`."""
    rows = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return pa.RecordBatch.from_struct_array(lists.flatten()).append_column(
        "row", pa.array(rows)
    )
