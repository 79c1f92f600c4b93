"""Content-defined chunking of texts into phrases, so that identical byte windows are split identically.

In every `span` consecutive positions, the one with the minimum byte n-gram hash is a cut point (winnowing,
Schleimer et al. 2003). Cut points selected within a window depend only on its bytes, and `span` is small enough
to guarantee at least two. The phrases between them form the window's core. Identical windows have identical
cores, so a search for duplicate windows only needs to consider suffixes that start at cut points.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import RaggedArray, distinct, ranges, run_bounds
from tillhouse.llm.hashing import GOLDEN_RATIO_64, uint64_windows, hash_slices

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class PhraseSegmentation:
    """Splits texts into phrases and groups consecutive windows into runs whose cores share a prefix.

    The windows of run i start at byte offsets [`starts[i]`, `ends[i]`) in text `rows[i]`. Their cores begin
    with the 2 ** `levels[i]` phrases at phrase index `positions[i]` of that text, and are less than twice
    that long. Texts shorter than a window have no phrases or runs.
    """

    def __init__(self, texts: pa.Array, window: int):
        self.text = RaggedArray.of_bytes(texts)
        self._gram = min(8, window // 2)
        span = (window - self._gram + 1) // 2
        self._cuts, span_starts = _winnow(self.text.values, self._gram, span)

        # A window's first and last cut points are selected by the spans at offsets 0 and `last_span`.
        last_span = window - span - self._gram + 1
        offsets = self.text.offsets
        boundaries = distinct(
            np.concatenate(
                [span_starts, span_starts - last_span, offsets, offsets - window + 1]
            )
        )
        boundaries = boundaries[boundaries >= 0]
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + window <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]
        first, last = (
            np.searchsorted(span_starts, starts + shift, "right") - 1
            for shift in (0, last_span)
        )
        levels = np.log2(last - first).astype(np.int64)

        bounds = run_bounds(first, levels)
        heads, tails = bounds[:-1], bounds[1:] - 1
        self.rows = rows[heads]
        self.levels = levels[heads]
        self._first = first[heads]
        self._last = last[tails]
        self.starts, self.ends = (
            starts[heads] - offsets[self.rows],
            ends[tails] - offsets[self.rows],
        )
        self._by_text = run_bounds(self.rows)
        self.positions = self._first - np.repeat(
            self._first[self._by_text[:-1]], np.diff(self._by_text)
        )

    def phrases(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each phrase's source row index, and its `rank` (a hash), `position`, `reach` and `levels`.

        `reach` is the maximum number of phrases, starting at this one, that lie within a single core. `levels`
        is a bitmask of the levels of all runs whose cores start at this phrase.
        """
        heads = self._by_text[:-1]
        tails = self._by_text[1:] - 1
        counts = self._last[tails] - self._first[heads]
        cut_indices = ranges(self._first[heads], counts)
        core_ends, level_masks = np.zeros((2, len(self._cuts)), np.int64)
        np.maximum.at(core_ends, self._first, self._last)
        np.add.at(level_masks, self._first, 1 << self.levels)
        # Include the n-gram at the next cut point to make short phrases more distinctive.
        lengths = self._cuts[cut_indices + 1] - self._cuts[cut_indices] + self._gram
        return np.repeat(self.rows[heads], counts), {
            "rank": hash_slices(
                self.text.values, self._cuts[cut_indices], lengths
            ).view(np.int64),
            "position": ranges(0, counts).astype(np.int32),
            "reach": (
                np.maximum.accumulate(core_ends)[cut_indices] - cut_indices
            ).astype(np.int32),
            "levels": level_masks[cut_indices].astype(np.int32),
        }


def _winnow(
    data: np.ndarray, ngram_size: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cut points and the start of the first span that selects each. Ties go to the leftmost hash."""
    min_hashes = uint64_windows(data) << (64 - 8 * ngram_size)
    min_hashes *= GOLDEN_RATIO_64
    min_hashes &= ~_POSITION_MASK
    min_hashes |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < span:
        shift = min(width, span - width)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        width += shift
    span_starts = run_bounds(min_hashes)[:-1]
    return (min_hashes[span_starts] & _POSITION_MASK).astype(np.int64), span_starts
