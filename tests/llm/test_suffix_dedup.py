import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, rows, collect_tuples
from tillhouse.llm import prefix_doubling, queries, suffix_dedup
from tillhouse.llm.suffix_dedup import remove_repeated_substrings


def brute_force_dedup(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        boundaries = [0, *[offset for span in spans for offset in span], len(data)]
        result[doc_id] = (
            len(data),
            spans,
            b"".join(
                data[a:b]
                for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
            ),
        )
    return result


def generate_overlapping_texts(window: int, alphabet: str) -> dict:
    """Generate texts that share substrings with lengths just below, at and above the window size."""
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(alphabet, k=6 * window)),
        "a" * 4 * window,
        "xyz" * 2 * window,
        "b" * window,
    ]
    for _ in range(150):
        parts = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            length = rng.choice([window - 1, window, window + 1, 3 * window])
            parts += [
                source[start : start + length],
                *rng.choices(alphabet, k=rng.choice([0, 1, window])),
            ]
        texts.append("".join(parts))
    texts += [*EDGE_CASE_TEXTS, *[texts[0]] * 70, "b" * (window - 1), "b" * window]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "window, letters, share_size",
    [(100, "abcdefgh ", 2048), (100, "aé", 3), (9, "abc", 20)],
)
def test_substring_removal_matches_brute_force(
    spark, fragmented, monkeypatch, window, letters, share_size
):
    monkeypatch.setattr(prefix_doubling, "_ROWS_AT_ONCE", 200)
    monkeypatch.setattr(suffix_dedup, "_STRETCHES_AT_ONCE", 100)
    texts = generate_overlapping_texts(window, letters)
    result_df = remove_repeated_substrings(
        create_documents_df(spark, texts.items()), window, share_size
    )
    assert collect_by_id(result_df, "n_bytes", "removed", "kept") == brute_force_dedup(
        texts, window
    )


def test_query_matches_brute_force(spark, medium_data):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_dedup(
            read_column_by_id(medium_data, "documents"), 100
        ).items()
    }
    result_df = queries.repeated_substrings(spark, medium_data)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_suffixes_share_rank_iff_prefixes_match(spark, fragmented):
    texts = [b"mississippi", b"missouri", b"sississi"]
    suffixes = [
        (doc_id, byte, position, len(text) - position, 0)
        for doc_id, text in enumerate(texts)
        for position, byte in enumerate(text)
    ]
    for level, tied_df in enumerate(
        prefix_doubling.find_tied_suffixes(
            create_df(spark, prefix_doubling.SUFFIX_SCHEMA, *suffixes)
        )
    ):
        by_rank, by_prefix = defaultdict(set), defaultdict(set)
        for doc_id, position, rank in collect_tuples(
            tied_df.select("doc_id", "position", "rank")
        ):
            by_rank[rank].add((doc_id, position))
        for doc_id, _, position, suffix_length, _ in suffixes:
            by_prefix[
                (
                    texts[doc_id][position : position + 2**level]
                    if suffix_length >= 2**level
                    else (doc_id, position)
                )
            ].add((doc_id, position))
        actual, expected = (
            {frozenset(group) for group in groups.values() if len(group) > 1}
            for groups in (by_rank, by_prefix)
        )
        assert actual == expected
    assert level >= 2


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(0, 60_000).encode("ascii", "ignore").decode()
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, text), (1, text), (2, f"<{text}>"), (None, text)]
        )
    )
    assert collect_by_id(remove_repeated_substrings(docs), "removed", "kept") == {
        1: ([], text.encode()),
        2: ([(1, len(text) + 1)], b"<>"),
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_tables_and_empty_texts(spark, texts):
    assert collect_by_id(
        remove_repeated_substrings(create_documents_df(spark, texts)), "kept"
    ) == dict.fromkeys(range(len(texts)), b"")


def test_rejects_one_byte_window(spark):
    with pytest.raises(ValueError, match="window"):
        rows(remove_repeated_substrings(create_documents_df(spark, []), window=1))
