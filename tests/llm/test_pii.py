"""Tests for PII detection and redaction. All personal data and secret keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_tables,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import to_multiset, evaluate, get_executed_plan, rows
from tillhouse.llm import queries
from tillhouse.llm.pii.boosting import (
    calibrated_threshold,
    fit_trees,
    predict,
    prediction_column,
)
from tillhouse.llm.pii.planting import generate_synthetic_examples
from tillhouse.llm.pii.redaction import detect_pii, fit_span_model, redact


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 14 <= len(terms) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_contains_reference_matches(result_df, texts: dict) -> None:
    actual = collect_by_id(
        result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        matches = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        expected_spans = [span for _, _, span in sorted(matches)]
        *counts, checksum, actual_spans = actual[doc_id]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ], text
        assert checksum == sha256(",".join(expected_spans).encode()).hexdigest(), text
        assert set(expected_spans) <= set(actual_spans.split(","))


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        generate_synthetic_examples(
            create_documents_df(spark, [generate_text(n, 40) for n in range(50)])
        )
    )


def test_query_adds_extra_spans_only_for_documents_with_secrets(spark, medium_data):
    result_df = queries.personal_data(spark, medium_data)
    texts = read_column_by_id(medium_data, "documents")
    assert_contains_reference_matches(result_df, texts)
    base_count_expr = "n_email + n_ip + n_card + n_phone"
    docs_with_extra_spans = collect_by_id(
        result_df.where(f"regexp_count(spans, '[a-z]:') > {base_count_expr}"), "spans"
    )
    assert docs_with_extra_spans.keys() == {
        doc_id
        for doc_id, text in texts.items()
        if re.search('AKIA[A-Z0-9]{16}|token = "', text)
    }
    assert docs_with_extra_spans and not re.search(
        "Python|Arrow|UDF", get_executed_plan(result_df)
    )


def test_query_matches_reference_rules_on_fuzzed_texts(spark, fragmented, tmp_path):
    rng = random.Random(0)
    parts = [
        *"..  --++@@()😀é\n_a",
        "0",
        "00",
        "255",
        "256",
        "1.2",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49301234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(parts, k=40)) for _ in range(1500)],
        "0.00.0255.9.1.2.3.4",
    ]
    result_df = queries.personal_data(
        spark, write_tables(tmp_path, documents=create_documents_df(spark, texts))
    )
    assert_contains_reference_matches(result_df, dict(enumerate(texts)))


def test_context_disambiguates_similar_values(spark, model):
    cases = {
        "😀 Please call 212-555-0187 today": "😀 Please call [PHONE] today",
        "Your order 212-555-0187 has left": None,
        "Their SSN is 078-05-1120.": "Their SSN is [NATIONAL_ID].",
        "born 1984-03-17, in a small town": "born [BIRTH_DATE], in a small town",
        "It was released 1984-03-17": None,
        "the secret: 9f86d081884c7d659a2feaa0c55ad015": "the secret: [SECRET]",
        "fixed in commit 9f86d081884c7d659a2feaa0c55ad015": None,
        "ask kim [at] example [dot] org or kim@example.org": "ask [EMAIL] or [EMAIL]",
        "pay to BE68 5390 0754 7034 soon": "pay to [IBAN] soon",
        "1.2.3.4@example.org and +1 (212) 555-0187": "[EMAIL] and [PHONE]",
        "In 2019 about 12 500 people paid 19.99": None,
    }
    docs = create_documents_df(spark, cases)
    expected = [redacted_text or text for text, redacted_text in cases.items()]
    assert collect_by_id(redact(docs, detect_pii(docs, model)), "text") == dict(
        enumerate(expected)
    )


def test_model_generalizes_to_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(
        create_documents_df(
            spark, [(n, generate_text(n, 40)) for n in range(1000, 2000)]
        ),
        1000,
    )
    expected_spans, actual_spans = (
        set(
            rows(
                df.selectExpr("doc_id", "inline(spans)"),
                "doc_id",
                "kind",
                "start",
                "end",
            )
        )
        for df in (examples_df, detect_pii(examples_df, model))
    )
    assert len(expected_spans & actual_spans) >= 0.95 * max(
        len(expected_spans), len(actual_spans)
    )


def test_redaction_handles_long_texts_duplicate_rows_and_conflicting_columns(
    spark, model
):
    long_texts = [
        "a" * 300_000 + " @",
        "7 " * 100_000,
        "x@y" + ".z" * 50_000,
        "a@b.c " * 5000,
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*long_texts, None, (5, "a@b.c"), (5, "a@b.c"), (None, "a@b.c")]
        )
    )
    redacted_df = redact(docs, detect_pii(docs, model))
    assert redacted_df.columns == docs.columns
    expected = [
        long_texts[0],
        long_texts[1],
        "[EMAIL]",
        "[EMAIL] " * 5000,
        None,
        "[EMAIL]",
    ]
    assert rows(redacted_df, "doc_id", "text") == to_multiset(
        *enumerate(expected), (5, "[EMAIL]")
    )


def test_trees_learn_feature_interaction_and_sql_predictions_match(spark):
    features = np.random.default_rng(0).integers(10, size=(1500, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 2)
    trees = fit_trees(features[:1400], labels[:1400])
    held_out_features = features[1400:]
    scores = evaluate(
        spark,
        prediction_column(trees, "features"),
        "features array<int>",
        *held_out_features.tolist(),
    )
    assert scores == pytest.approx(predict(trees, held_out_features))
    assert [score > 0.5 for score in scores] == labels[1400:].tolist()


@pytest.mark.parametrize(
    ("precision", "threshold"), [(0.5, 0.5), (0.7, 0.6), (1.0, 0.8)]
)
def test_calibrated_threshold_meets_target_precision(precision, threshold):
    scores = np.array([0.2, 0.6, 0.7, 0.8, 0.9, 0.95])
    labels = np.array([True, False, True, False, True, True])
    assert calibrated_threshold(scores, labels, precision) == threshold


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not rows(
        queries.personal_data(
            spark, write_tables(tmp_path, documents=create_documents_df(spark, []))
        )
    )
