import random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_reference_sql,
    generate_text,
    write_tables,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, get_executed_plan, rows
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import deduplicate_lines, build_keep_bitmaps

BOILERPLATE_LINE = "This notice stands at the foot of every single page"


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.line_dedup(spark, medium_data),
        medium_data,
        read_reference_sql("line_dedup"),
    )


def test_edge_case_and_skewed_lines_match_reference_sql(spark, fragmented, tmp_path):
    rng = random.Random(0)
    boilerplate_variants = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\r",
        f"\x0b{BOILERPLATE_LINE}\x0c",
        f" {BOILERPLATE_LINE}",
    ]
    edge_case_lines = [
        "é" * 39,
        "😀" * 39,
        "😀" * 40,
        "É" * 40 + "A",
        "é" * 40 + "A",
        "é" * 40 + "a",
        "",
        " " * 50,
    ]
    rare_lines = [generate_text(n, 15) for n in range(300)]
    texts = [
        "\n".join(
            [
                rng.choice(boilerplate_variants),
                rng.choice(edge_case_lines),
                *rng.choices(rare_lines, k=2),
            ]
        )
        for _ in range(700)
    ]
    long_text = "\n".join(
        BOILERPLATE_LINE if n in (0, 63, 64, 127, 9000) else f"line {n}"
        for n in range(20_000)
    )
    data_dir = write_tables(
        tmp_path,
        documents=create_documents_df(
            spark,
            [
                long_text,
                BOILERPLATE_LINE,
                *EDGE_CASE_TEXTS,
                *texts,
                f"{BOILERPLATE_LINE}\n" * 3,
            ],
        ),
    )
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), data_dir, read_reference_sql("line_dedup")
    )


def test_bitmap_omits_words_with_no_dropped_lines(spark):
    docs = create_documents_df(
        spark, ["\n" * 641 + BOILERPLATE_LINE + "\n" * 500, BOILERPLATE_LINE]
    )
    bitmaps_df = build_keep_bitmaps(docs, min_documents=2)
    assert collect_by_id(bitmaps_df, "n_dropped", "keep_bitmap") == {
        0: (1, [(10, ~0b10)])
    }
    plan = get_executed_plan(bitmaps_df)
    assert "rangepartitioning" in plan and "hashpartitioning(key" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_can_keep_duplicate_lines_in_oldest_document(spark, fragmented):
    docs = create_documents_df(
        spark, [f"{BOILERPLATE_LINE}\n{generate_text(n // 2, 20)}" for n in range(400)]
    )
    dropped_counts = collect_by_id(
        deduplicate_lines(docs, min_documents=2, newest_keeps=False), "n_dropped"
    )
    assert dropped_counts == {n: (n > 0) + n % 2 for n in range(400)}


def test_duplicate_rows_count_once_and_other_columns_pass_through(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, BOILERPLATE_LINE),
                (1, BOILERPLATE_LINE),
                (2, BOILERPLATE_LINE),
                (3, None),
                (None, BOILERPLATE_LINE),
            ],
        )
    )
    assert not rows(deduplicate_lines(docs, min_documents=3).where("n_dropped > 0"))
    cleaned_df = deduplicate_lines(docs, min_documents=2)
    assert cleaned_df.columns == docs.columns
    assert rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "record"
    ) == to_multiset(
        (1, "", 1, 1, "x"),
        (1, "", 1, 1, "x"),
        (2, BOILERPLATE_LINE, 1, 0, "x"),
        (3, None, 1, 0, "x"),
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(deduplicate_lines(create_documents_df(spark, [])))
