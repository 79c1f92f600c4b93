"""NumPy and Arrow helpers for the work that is done inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays made from a chunk of text to stay in the processor's cache.
CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class RaggedArray:
    """Rows of differing length: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """The bytes of strings or binaries without nulls. They are not copied."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        return gather_slices(self.values, starts, self.offsets[rows + 1] - starts)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Each row's values as raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    return RaggedArray.of_lengths(values[ranges(starts, lengths)], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all keys starts, followed by the number of rows."""
    opens = np.zeros(len(keys[0]) + 1, bool)
    opens[[0, -1]] = True
    for key in keys:
        opens[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(opens)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For integers, sorting is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Batches:
    """The rows in slices of about `size` bytes of `text`. No text is cut."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, end in pairwise(run_bounds(ends // size)):
            yield batch.slice(start, end - start)


def chunk_by_rows(batches: Iterable[pa.RecordBatch], rows: int) -> Batches:
    """The batches joined into chunks of at least `rows` rows, and the rest."""
    held = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def iter_sorted_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """One batch per group of a partition that is sorted by `keys`."""
    held, held_key = [], None
    for batch in batches:
        key_columns = columns(batch, *keys)
        for start, end in pairwise(run_bounds(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            if held and key != held_key:
                yield held[0] if len(held) == 1 else pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = key
    if held:
        yield pa.concat_batches(held)
