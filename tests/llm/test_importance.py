import math

import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.importance import count_ngrams, gumbel_top_k, resample_by_quality
from tillhouse.sources.folder import read_tables

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("size", ["small", "large"])
def test_classifies_held_out_documents_correctly(spark, request, size):
    data_dir = request.getfixturevalue(f"{size}_data")
    docs, labels_df = read_tables(spark, data_dir, "documents", "labels")
    kept_by_id = collect_by_id(
        resample_by_quality(docs, labels_df.where("doc_id % 3 > 0")), "kept"
    )
    held_out_labels = {
        doc_id: quality
        for doc_id, quality in read_column_by_id(data_dir, "labels", "quality").items()
        if doc_id % 3 == 0
    }
    positives_kept, negatives_kept = (
        [
            kept_by_id[doc_id]
            for doc_id in held_out_labels
            if held_out_labels[doc_id] == label
        ]
        for label in (1, 0)
    )
    assert sum(positives_kept) / len(positives_kept) >= 0.99
    assert sum(negatives_kept) / len(negatives_kept) <= 0.05


def test_query_classifies_every_document(spark, medium_data):
    kept_by_id = collect_by_id(queries.quality_resampling(spark, medium_data), "kept")
    assert kept_by_id.keys() == read_column_by_id(medium_data, "documents").keys()
    assert 0.8 < sum(kept_by_id.values()) / len(kept_by_id) < 0.92


def test_ngrams_do_not_cross_document_boundaries(spark):
    assert (
        count_ngrams(
            create_documents_df(
                spark, ["one two, three", "four", None, "five five"], partitions=1
            )
        ).sum()
        == 7 + 4
    )


@pytest.mark.parametrize("k", [0, 1, 1700, 5000, 9999])
def test_top_k_matches_full_sort(spark, k):
    weights_df = spark.range(5000).select(
        col("id").alias("doc_id"), expr("pow(-900, id % 3)").alias("log_weight")
    )
    ranked_rows = sorted(
        collect_tuples(gumbel_top_k(weights_df, k).select("gumbel_key", "kept")),
        reverse=True,
    )
    assert [kept for _, kept in ranked_rows] == [rank < k for rank in range(5000)]


def test_samples_documents_in_proportion_to_weights(spark):
    weights_df = spark.range(100_000).selectExpr(
        "id as doc_id", f"id % 2 * {math.log(3)}D as log_weight"
    )
    (high_weight_fraction,) = (
        gumbel_top_k(weights_df, 2000).where("kept").agg(avg(col("doc_id") % 2)).first()
    )
    assert high_weight_fraction == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_documents_and_labels(spark, fragmented):
    # Synthetic spam: symbol-separated words, and keyword stuffing with words absent from the labeled documents.
    spam_texts = [generate_text(n, 80).replace(" ", " ### ") for n in range(10)] + [
        f"deal{n} " * 60 for n in range(10)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:4],
        *spam_texts,
        *[generate_text(n, 200) for n in range(60)],
        generate_text(99, 30_000),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts, (30, texts[30]), (None, texts[31])])
    )
    edge_case_labels = [(4, 0), (4, 1), (5, 0), (6, None), (None, 1), (777, 1), (30, 1)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        *edge_case_labels,
        *[(doc_id, 1) for doc_id in range(24, 85, 2)],
    )
    result_df = resample_by_quality(docs, labels_df)
    assert rows(result_df.where("kept"), "doc_id") == to_multiset(*range(24, 85), 30)
    assert rows(result_df.where("log_weight is null"), "doc_id") == to_multiset(
        0, 1, 2, 3
    )


def test_empty_labels_keep_all_documents_and_empty_corpus_returns_no_rows(spark):
    docs = create_documents_df(spark, ["some words", "some more"])
    assert collect_by_id(
        resample_by_quality(docs, create_df(spark, LABELS_SCHEMA)), "kept"
    ) == {0: True, 1: True}
    assert not rows(
        resample_by_quality(
            create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, (1, 1))
        )
    )
