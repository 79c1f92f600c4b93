import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_tables,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillhouse.sources.folder import read_table
from tillhouse.storage.scratch import materialize

FOOTER = "ko ba mi tu sha len vo di ko mi ba tu len sha vo"


def ids(docs) -> set:
    return {doc_id for (doc_id,) in rows(docs, "doc_id")}


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # Synthetic corpus: clean text, spam, a shared footer, duplicates and a leaked benchmark item.
    benchmark_item = generate_text("item", 30)
    original_text = generate_text("original", 500)
    clean_texts = {n: f"{generate_text(n, 200)}\n{FOOTER}" for n in range(60)}
    spam_texts = {
        100 + n: generate_text(-n, 80).replace(" ", " $$$ ") for n in range(12)
    }
    special_cases = {
        200: original_text,
        201: original_text,
        202: f"{original_text} ko",
        300: f"{generate_text('host', 300)} {benchmark_item}",
        400: None,
    }
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int",
        *[(doc_id, int(doc_id < 100)) for doc_id in [*clean_texts, *spam_texts]],
    )
    data_dir = write_tables(
        tmp_path,
        labels=labels_df,
        benchmark=create_df(spark, "item_id bigint, text string", (1, benchmark_item)),
    )
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [*(clean_texts | spam_texts | special_cases).items(), (3, clean_texts[3])],
        )
    )

    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_by_stage[name], docs = ids(docs) - ids(output_df), output_df
    assert removed_by_stage == {
        "quality": {*spam_texts, 400},
        "line_dedup": set(),
        "near_dedup": {201, 202},
        "decontamination": {300},
    }
    assert [
        doc_id for doc_id, text in collect_by_id(docs, "text").items() if FOOTER in text
    ] == [59]


def test_pipeline_packs_high_quality_documents(spark, medium_data):
    packed_ids = ids(corpus_pipeline.run(spark, medium_data))
    texts = read_column_by_id(medium_data, "documents")
    quality_by_id = read_column_by_id(medium_data, "labels", "quality")
    assert all(quality_by_id.get(doc_id, 1) for doc_id in packed_ids)
    assert len(packed_ids) > 0.7 * len(texts)


def test_remove_boilerplate_recomputes_n_chars(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    cleaned_df = corpus_pipeline.remove_boilerplate(spark, docs, medium_data)
    assert cleaned_df.dtypes == docs.dtypes
    assert all(
        len(text) == length for text, length in rows(cleaned_df, "text", "n_chars")
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_data, stage):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
        )
    )
    assert (
        {4, 5, 6}
        <= ids(stage(spark, docs, small_data))
        <= set(range(len(EDGE_CASE_TEXTS)))
    )
    assert not rows(stage(spark, docs.limit(0), small_data))
