"""Vectorised 64-bit hashes of byte strings, words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import RaggedArray, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_BLANK, _MARK, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    _LETTER if byte >= 0x80 or chr(byte).isalnum() else _MARK if byte > 0x20 else _BLANK
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte slice of `data`. Slices must be non-empty."""
    windows = uint64_windows(data)
    hashes = (
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_slices = np.flatnonzero(lengths > 8)
    if len(long_slices):
        tail_counts = (lengths[long_slices] - 1) >> 3
        offsets = ranges(1, tail_counts) << 3
        slice_ids = np.repeat(long_slices, tail_counts)
        tails = (
            windows[starts[slice_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        prefix_sums = np.cumsum(
            mix64(tails + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        )
        hashes[long_slices] += np.diff(
            prefix_sums[np.cumsum(tail_counts) - 1], prepend=np.uint64(0)
        )
    return mix64(hashes)


class TokenizedTexts:
    """Lowercased tokens for a batch of texts: runs of letters and digits, and optionally runs of punctuation."""

    def __init__(self, texts: pa.Array, punctuation: bool = False):
        lowered = RaggedArray.of_bytes(pc.utf8_lower(texts))
        byte_classes = _classify_bytes(lowered.values)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[lowered.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(
            byte_classes[bounds[:-1]] >= (_MARK if punctuation else _LETTER)
        )
        self._data = lowered.values
        self._starts = bounds[token_runs]
        self._ends = bounds[token_runs + 1]
        hashes = hash_slices(self._data, self._starts, self._ends - self._starts)
        self.hashes = RaggedArray(
            hashes, np.searchsorted(self._starts, lowered.offsets)
        )

    def stem_hashes(self, stem_bytes: int) -> RaggedArray:
        """Hash the first `stem_bytes` bytes of each token. Tokens within that length keep their full-token hash."""
        lengths = np.minimum(self._ends - self._starts, stem_bytes)
        return RaggedArray(
            hash_slices(self._data, self._starts, lengths), self.hashes.offsets
        )

    def of_text(self, row: int) -> list[bytes]:
        """Return one text's tokens as bytes, for exact comparisons that cannot tolerate hash collisions."""
        span = slice(*self.hashes.offsets[row : row + 2])
        data = memoryview(self._data)
        bounds = zip(
            self._starts[span].tolist(), self._ends[span].tolist(), strict=True
        )
        return [bytes(data[start:end]) for start, end in bounds]


def ngram_hashes(tokens: RaggedArray, n: int) -> RaggedArray:
    """Hash every n-gram in each row. Rows with fewer than `n` tokens produce no hashes."""
    num_windows = max(len(tokens.values) - n + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens.values[shift : shift + num_windows]
    lengths = np.maximum(tokens.lengths - n + 1, 0)
    return RaggedArray.of_lengths(
        mix64(hashes[ranges(tokens.offsets[:-1], lengths)]), lengths
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify UTF-8 bytes. Non-ASCII counts as letters, except punctuation in U+0080-00BF, U+2000-203F, U+3000-303F."""
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    lead_offsets = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    widths = np.where(
        data[lead_offsets] == 0xC2, 2, 3 * (data[lead_offsets + 1] == 0x80)
    )
    byte_classes[ranges(lead_offsets, widths)] = _MARK
    return byte_classes
