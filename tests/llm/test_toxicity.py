import random
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_tables,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.sources.folder import read_tables

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_precision_and_recall_meet_thresholds(spark, large_data):
    predicted = collect_by_id(
        queries.toxicity_scores(spark, large_data).where("held_out"), "predicted"
    )
    labels = read_column_by_id(large_data, "labels", "toxic")
    outcomes = [
        (predicted[doc_id], toxic)
        for doc_id, toxic in labels.items()
        if doc_id in predicted
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.85


def test_held_out_labels_and_other_columns_have_no_effect(spark, small_data, tmp_path):
    docs, labels = read_tables(spark, small_data, "documents", "labels")
    held_out_ids = [
        doc_id
        for doc_id in read_column_by_id(small_data, "documents")
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    flipped_labels = labels.withColumn(
        "toxic", F.abs(col("toxic") - col("doc_id").isin(held_out_ids).cast("int"))
    )
    modified_data = write_tables(
        tmp_path,
        documents=with_conflicting_columns(docs.select("doc_id", "text")),
        labels=flipped_labels,
    )
    before, after = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (small_data, modified_data)
    )
    assert collect_by_id(after, "score") == pytest.approx(
        collect_by_id(before, "score")
    )
    assert collect_by_id(after.where("held_out"), "score").keys() == set(held_out_ids)


def test_learns_term_interactions_when_single_terms_are_uninformative(spark):
    # Synthetic data: each adjective is toxic for one fictional group and non-toxic for the other.
    rng = random.Random(0)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(2000)]
    texts = [
        f"{['tall', 'hairy'][a]} {generate_text(n, 20)} {['dwarves', 'elves'][b]}"
        for n, (a, b) in enumerate(cases)
    ]
    docs = create_documents_df(spark, texts)
    labels = [(n, int(a == b)) for n, (a, b) in enumerate(cases)]

    def compute_accuracy(rank: int) -> float:
        model = fit_toxicity_model(
            docs,
            create_df(spark, LABELS_SCHEMA, *labels[:1600]),
            rank=rank,
            terms_per_shard=20_000,
        )
        scores = collect_by_id(score_toxicity(docs, model), "score")
        return (
            sum((scores[doc_id] >= 0.5) == toxic for doc_id, toxic in labels[1600:])
            / 400
        )

    assert compute_accuracy(rank=8) >= 0.95
    assert compute_accuracy(rank=0) <= 0.7


def test_handles_edge_case_rows_and_toxic_term_at_end_of_long_text(spark, fragmented):
    training_docs = [
        (100 + n, generate_text(n, 60) + " nincompoop" * (n % 5 == 0))
        for n in range(300)
    ]
    long_texts = [
        (50, generate_text(0, 100_000)),
        (51, generate_text(0, 100_000) + " Nincompoop!"),
    ]
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *long_texts,
            *training_docs,
            training_docs[0],
            (None, "nincompoop"),
        ],
    )
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1), (100, 0)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        *edge_case_labels,
        *[(100 + n, int(n % 5 == 0)) for n in range(300)],
    )
    scores = collect_tuples(score_toxicity(docs, fit_toxicity_model(docs, labels)))
    assert (
        all(0 <= score <= 1 for _, score in scores) and len(scores) == docs.count() - 1
    )
    assert sorted(doc_id for doc_id, score in scores if score >= 0.3) == [
        51,
        100,
        *range(100, 400, 5),
    ]


def test_empty_tables(spark):
    docs = create_documents_df(spark, ["some words", None])
    model = fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA))
    assert collect_by_id(score_toxicity(docs, model), "score") == pytest.approx(
        {0: 0.01, 1: 0.01}
    )
    assert not rows(score_toxicity(create_documents_df(spark, []), model))
