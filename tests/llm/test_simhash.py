import random
import re

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    brute_force_components,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    near_duplicate_groups,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two three",
        "an even number of shingles",
        generate_text(0, 40_000),
        "again " * 70_000,
    ]
    actual = collect_by_id(
        compute_fingerprints(
            with_conflicting_columns(create_documents_df(spark, texts))
        ),
        "fingerprint",
    )
    assert {doc_id: value % 2**64 for doc_id, value in actual.items()} == dict(
        enumerate(map(plain_fingerprint, texts))
    )


@pytest.mark.parametrize(
    ("distance", "variants_per_cell"), [(4, 1 << 20), (3, 4), (0, 1 << 20)]
)
def test_groups_match_brute_force(spark, fragmented, distance, variants_per_cell):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < 150:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    fingerprints = dict(
        zip(rng.sample(range(-500, 500), len(values)), values, strict=True)
    )
    fingerprints_df = create_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        *[(doc_id, value - 2**63) for doc_id, value in fingerprints.items()],
    )
    result_df = group_fingerprints(fingerprints_df, distance, variants_per_cell).select(
        "doc_id", "component_id"
    )
    expected = brute_force_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )
    assert collect_by_id(result_df, "component_id") == expected


def test_simhash_query_matches_brute_force(spark, small_data):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in read_column_by_id(small_data, "documents").items()
    }
    components = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(components.values())) < len(components)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert rows(queries.simhash_groups(spark, small_data)) == to_multiset(*expected)


def test_keeps_one_row_per_near_duplicate_group(spark, fragmented):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    duplicates = [(doc_id, text) for doc_id in range(100, 400)]
    records = [
        (9, text + " more"),
        (7, other_text),
        (7, other_text),
        (3, None),
        (4, ""),
        (None, generate_text(3, 9)),
        *duplicates,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "record") == to_multiset(
        (9, "x"), (7, "x"), (3, "x")
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(
        near_duplicate_groups(create_documents_df(spark, [])),
        "doc_id",
        "fingerprint",
        "component_id",
    )
