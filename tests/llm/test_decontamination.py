import random
import re
from itertools import product

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_matches(docs: dict, items: dict, threshold: float = 0.8) -> list[tuple]:
    doc_shingles, item_shingles = (
        {key: shingles(text) for key, text in texts.items()} for texts in (docs, items)
    )
    pairs = product(doc_shingles.items(), item_shingles.items())
    containment_scores = [
        (doc_id, item_id, len(doc & item) / len(item))
        for (doc_id, doc), (item_id, item) in pairs
        if item
    ]
    return [match for match in containment_scores if match[2] >= threshold]


@pytest.mark.parametrize(
    ("threshold", "max_index_bytes"), [(0.8, 1 << 20), (0.5, 20_000)]
)
def test_benchmark_matches_equal_brute_force(
    spark, fragmented, threshold, max_index_bytes
):
    rng = random.Random(0)
    items = [
        generate_text(f"item {n}", num_words)
        for n, num_words in enumerate([5, 6, 9, 14, 24, 44, 90, 300, 900] * 3)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for n in range(300):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(4)):
            words.insert(
                rng.randrange(len(words)),
                generate_text(rng.random(), rng.choice([1, 200])),
            )
        words = words[: rng.randint(len(words) * 3 // 4, len(words) + 9)]
        texts.append(
            " ".join(
                [
                    generate_text(n, rng.choice([0, 7, 150])),
                    *words,
                    generate_text(-n, rng.choice([0, 500])),
                ]
            )
        )
    texts.append(f"{generate_text(1, 100_000)} {items[0]} {items[3]}")
    benchmark_df = create_df(spark, ITEMS_SCHEMA, *enumerate(items))
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts),
        benchmark_df,
        threshold,
        max_index_bytes=max_index_bytes,
    )
    expected = brute_force_matches(
        dict(enumerate(texts)), dict(enumerate(items)), threshold
    )
    assert 100 < len(expected) < 290
    assert rows(matches_df) == to_multiset(*expected)


def test_contamination_query_matches_brute_force(spark, medium_data):
    texts = read_column_by_id(medium_data, "documents")
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_matches(
            texts, read_column_by_id(medium_data, "benchmark")
        )
    }
    assert contaminated_ids
    assert collect_by_id(
        queries.benchmark_contamination(spark, medium_data), "contaminated"
    ) == {doc_id: doc_id in contaminated_ids for doc_id in texts}


def test_handles_nulls_duplicates_and_formatting_differences(spark):
    item = "What is the café's name, and who runs it?"
    benchmark_df = create_df(
        spark,
        ITEMS_SCHEMA,
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "what is the"),
        (None, item),
    )
    reformatted_item = "Q: WHAT is\nthe CAFÉ’s name — and who runs it"
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [(1, reformatted_item), (1, reformatted_item), (2, None), (None, item)],
        )
    )
    report_df = summarize_contamination(
        docs, find_benchmark_matches(docs, benchmark_df)
    )
    assert rows(report_df) == to_multiset(
        (1, True, 1, 1.0), (1, True, 1, 1.0), (2, False, 0, 0.0)
    )


def test_empty_inputs_return_no_matches(spark):
    text = generate_text(0, 30)
    assert not rows(
        find_benchmark_matches(
            create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, (1, text))
        )
    )
    assert not rows(
        find_benchmark_matches(
            create_documents_df(spark, [text]), create_df(spark, ITEMS_SCHEMA)
        )
    )
