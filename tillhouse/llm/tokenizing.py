"""Encode texts as token ids within a Spark task, using a pretrained tokenizer from the `tokenizers` library."""

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import RaggedArray

MAX_REMEMBERED_WORDS = 200_000

_TEXT_BATCH_SIZE = 64
_WORDS_PER_SEQUENCE = 64
_LOOKUP_BATCH_SIZE = 1 << 16
# Lead bytes of all UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A byte-level tokenizer never merges across a word's leading space, or a letter with a comma or period. For
    such tokenizers, texts are split at those boundaries and the token ids of the most frequent words are cached.
    All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._word_leads, self._token_bytes = _build_split_tables(
            json.loads(tokenizer_json)
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int64)
        self._ids = RaggedArray.of_lengths(np.empty(0, "<u4"), [])

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._word_leads is None:
            return self._encode_each(texts)
        text = RaggedArray.of_bytes(texts)
        words = self._words(text)
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, words.to_binary()]
        ).dictionary_encode()
        word_indices = dict_encoded.indices[num_cached:].to_numpy()
        new_ids = self._encode_words(dict_encoded.dictionary[num_cached:])
        ids = RaggedArray.of_lengths(
            np.append(self._ids.values, new_ids.values),
            np.append(self._ids.lengths, new_ids.lengths),
        )

        counts = np.bincount(word_indices, minlength=len(ids))
        counts[:num_cached] += self._uses
        most_frequent = np.sort(
            np.argsort(counts, kind="stable")[-MAX_REMEMBERED_WORDS:]
        )
        self._known, self._uses, self._ids = (
            dict_encoded.dictionary.take(most_frequent),
            counts[most_frequent],
            ids.take(most_frequent),
        )

        batches = np.array_split(
            word_indices, len(word_indices) // _LOOKUP_BATCH_SIZE + 1
        )
        ids_by_word = RaggedArray.of_lengths(
            np.concatenate([ids.take(batch).values for batch in batches]),
            ids.lengths[word_indices],
        )
        return RaggedArray(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(words.offsets, text.offsets)],
        )

    def _opening_blanks(self, text: RaggedArray) -> np.ndarray:
        """Return a mask of the positions where a space or newline is guaranteed to start a token."""
        data = text.values
        is_boundary = np.zeros(len(text.values) + 1, bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_positions] = self._word_leads[
            data[whitespace_positions + 1]
        ]
        is_boundary[text.offsets - 1] = False
        return is_boundary

    def _words(self, text: RaggedArray) -> RaggedArray:
        data = text.values
        is_boundary = self._opening_blanks(text)
        punctuation_positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
        is_boundary[text.offsets] = True
        return RaggedArray(data, np.flatnonzero(is_boundary))

    def _encode_words(self, new: pa.Array) -> RaggedArray:
        """Return token ids per word. Concatenating words at safe boundaries halves the tokenizer's work."""
        words = RaggedArray.of_bytes(new)
        is_break = ~self._opening_blanks(words)[words.offsets]
        is_break[::_WORDS_PER_SEQUENCE] = True
        ids = self._encode_each(
            RaggedArray(words.values, words.offsets[is_break])
            .to_binary()
            .cast(pa.string())
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), words.offsets, "right"),
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = array("I"), []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return RaggedArray.of_lengths(np.array(ids, "<u4"), lengths)


def _build_split_tables(
    config: dict,
) -> tuple[np.ndarray, np.ndarray] | tuple[None, None]:
    """Build two lookup tables: whether a space before each byte always starts a token, and byte length by token id.

    Both are None if the tokenizer does not guarantee these token boundaries.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_boundaries = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
        for token in added_tokens
    )
    if (
        not is_byte_level
        or crosses_boundaries
        or config["normalizer"]
        or not _has_full_byte_coverage(model)
    ):
        return None, None
    starts_word = np.ones(256, bool)
    starts_word[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    token_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    token_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return starts_word, np.bincount(
        list(token_lengths), list(token_lengths.values())
    ).astype(np.int64)


def _has_full_byte_coverage(model: dict) -> bool:
    """Return whether the model's tokens always contain exactly one character per input byte."""
    has_subword_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return (
        "merges" in model
        and not has_subword_markers
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
