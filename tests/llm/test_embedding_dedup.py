import math
from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    write_tables,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillhouse.llm import cap_filters, queries
from tillhouse.llm.cap_filters import CapFilters, FilterPlan, unit
from tillhouse.llm.embedding_dedup import group_similar_embeddings

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    orthogonal = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal = unit(orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None])
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_vectors(count: int, dim: int = 64) -> np.ndarray:
    return unit(np.random.default_rng(count).standard_normal((count, dim)))


def test_decoding_returns_all_codewords_above_threshold(monkeypatch):
    monkeypatch.setattr(cap_filters, "_MAX_CODEWORDS", 128)
    filters = CapFilters(FilterPlan(length=64, cap_share=5e-6))
    vectors = random_vectors(40)
    scores = filters.block_scores(vectors, 0)
    expected_counts = [
        (reduce(np.add.outer, scores[:, row]) >= filters.threshold).sum()
        for row in range(40)
    ]
    assert len(scores) == 3 and sum(expected_counts) > 10
    assert [
        len(set(filters.passed(vectors)[row])) for row in range(40)
    ] == expected_counts


@pytest.mark.parametrize(
    ("length", "table_size"), [(3, 100), (64, 50_000), (64, 10**9), (300, 10**6)]
)
def test_pairs_at_similarity_threshold_share_a_filter(length, table_size):
    filters = CapFilters(FilterPlan.tuned(length, table_size, 0.95, 0.001))
    vectors = random_vectors(500, length)
    left = filters.passed(vectors)
    right = filters.passed(rotate_vectors(vectors, 0.95, 1))
    assert np.mean([not set(left[i]).isdisjoint(right[i]) for i in range(500)]) >= 0.99


@pytest.mark.parametrize(("tile_size", "crowd_sample"), [(16, 2048), (40, 0)])
def test_groups_match_brute_force(spark, fragmented, tile_size, crowd_sample):
    base_vectors = random_vectors(60)
    chain = [
        base_vectors[:20],
        first_hop := rotate_vectors(base_vectors[:20], 0.951, 1),
        rotate_vectors(first_hop, 0.951, 2),
        rotate_vectors(base_vectors[:20], 0.949, 3),
    ]
    duplicates = np.repeat(base_vectors[20:21], 40, axis=0)
    dense_cluster = [
        duplicates,
        rotate_vectors(duplicates, 0.999, 4),
        rotate_vectors(duplicates, 0.99, 5),
        rotate_vectors(duplicates, 0.96, 6),
    ]
    vectors = (
        np.random.default_rng(0)
        .permutation(np.concatenate([base_vectors, *chain, *dense_cluster]))
        .astype(np.float32)
    )
    is_similar = unit(vectors) @ unit(vectors).T >= 0.95
    components = brute_force_components(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    embeddings_df = create_df(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    result_df = group_similar_embeddings(
        embeddings_df, miss_rate=1e-5, tile_size=tile_size, crowd_sample=crowd_sample
    )
    expected = {
        vec_id: (is_similar[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    }
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == expected


def test_query_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [3e38, 3e38]),
        (21, [1e-44, 1e-44]),
        (21, [1e-44, 1e-44]),
        (22, [1.0, 1.1]),
        (None, [1.0, 1.0]),
    ]
    other_rows = [(30, [1.0, 1.0, 0.0]), (31, [1.0, 1.0, -0.0]), (32, [-1.0, -1.0])]
    embeddings_df = with_conflicting_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            *enumerate(invalid_vectors),
            *similar_rows,
            *other_rows,
        )
    )
    result_df = queries.embedding_duplicates(
        spark, write_tables(tmp_path, embeddings=embeddings_df)
    )
    expected = {
        20: (2, 20),
        21: (2, 20),
        22: (2, 20),
        30: (1, 30),
        31: (1, 30),
        32: (0, 32),
    }
    assert (
        collect_by_id(result_df, "n_links", "component_id")
        == {vec_id: (0, vec_id) for vec_id in range(14)} | expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(group_similar_embeddings(create_df(spark, VECTORS_SCHEMA)))
