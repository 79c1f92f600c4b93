"""Train a PII span classifier, detect PII spans, and redact them from documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exists,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.documents import deduplicate_by_id, select_texts, apply_text_edits
from tillhouse.llm.pii.boosting import (
    Tree,
    calibrated_threshold,
    fit_trees,
    predict,
    prediction_column,
)
from tillhouse.llm.pii.candidates import KINDS, candidate_spans
from tillhouse.storage.scratch import materialize

MAX_CANDIDATES = 20_000
TARGET_PRECISION = 0.95


@dataclass(frozen=True)
class SpanModel:
    """Gradient-boosted trees and the per-kind score thresholds above which a span is redacted."""

    trees: list[Tree]
    thresholds: dict[str, float]


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Train a span classifier on documents with ground-truth `spans` (kind, start, end).

    Samples at most `max_candidates` candidate spans and splits them 75/25 by document. The trees are fitted on
    the training split; the holdout is used to find the lowest threshold per kind that meets `precision`.
    """
    annotated = materialize(annotated.select("doc_id", "text", "spans"))
    candidates = candidate_spans(deduplicate_by_id(select_texts(annotated))).join(
        annotated.drop("text"), "doc_id"
    )

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    examples = candidates.select(
        xxhash64("doc_id", "start", "features").alias("draw"),
        "kind",
        "features",
        coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
        (pmod(xxhash64("doc_id"), 4) == 0).alias("held_out"),
    )
    sample = examples.orderBy("draw").limit(max_candidates).collect()
    kinds, features, labels, held_out = (
        np.array([row[name] for row in sample], dtype)
        for name, dtype in (
            ("kind", str),
            ("features", int),
            ("label", bool),
            ("held_out", bool),
        )
    )
    trees = fit_trees(features[~held_out], labels[~held_out])
    scores = predict(trees, features)
    holdouts = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: calibrated_threshold(scores[mask], labels[mask], precision)
        for kind, mask in holdouts.items()
    }
    return SpanModel(trees, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's PII `spans` (start, kind, end, certain, score), sorted by start, then `KINDS` order.

    Offsets are zero-based code point indices, and `end` is exclusive. Well-formed emails, IP addresses, card
    numbers and international phone numbers are `certain` and always included, even if they overlap. Any other
    candidate is included if it scores above its threshold and is not contained in another selected span. Ties
    between spans with the same offsets are broken by highest score, then `KINDS` order.

    Null or empty text has no spans. For duplicate `doc_id`s, the lexicographically smallest text is used.
    """
    texts = deduplicate_by_id(select_texts(docs))
    order = array_position(lit(list(KINDS)), col("kind")).cast("int")
    threshold = element_at(
        lit([model.thresholds[kind] for kind in KINDS]), col("order")
    )
    scored = candidate_spans(texts).withColumns(
        {"order": order, "score": prediction_column(model.trees, "features")}
    )
    classified = scored.withColumn(
        "selected", col("certain") | (col("score") > threshold)
    )

    span_window = Window.partitionBy("doc_id").orderBy(
        "start", *map(desc, ["end", "certain", "score"]), "order"
    )
    preceding = span_window.rowsBetween(Window.unboundedPreceding, -1)
    with_coverage = classified.withColumn(
        "covered_to", F.max(when(col("selected"), col("end"))).over(preceding)
    )
    is_included = expr("certain or selected and end > coalesce(covered_to, 0)")
    included_span = when(
        is_included, struct("start", "order", "kind", "end", "certain", "score")
    )
    spans = transform(
        sort_array(collect_list(included_span)), lambda span: span.dropFields("order")
    )
    detections = with_coverage.groupBy("doc_id").agg(spans.alias("spans"))
    return (
        texts.select("doc_id")
        .join(detections, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
    )


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Return `docs` with each span in `detections` replaced in `text` by a placeholder for its kind, e.g. `[EMAIL]`.

    Texts without spans, including nulls, are unchanged. Rows that share a `doc_id` are redacted at the same offsets.
    """
    spans = detections.select(
        "doc_id", posexplode("spans").alias("number", "span")
    ).select("doc_id", "number", "span.*")
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outer_spans = spans.withColumn(
        "resume", coalesce(F.max("end").over(preceding), lit(0))
    ).where("end > resume")
    redactions = sort_array(collect_list(struct("number", "resume", "start", "kind")))
    edits = outer_spans.groupBy("doc_id").agg(
        redactions.alias("cuts"), F.max("end").alias("rest")
    )

    def mask_spans(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(
                F.slice(chars, (start + 1).cast("int"), length.cast("int")), ""
            )

        def render_segment(span: Column) -> Column:
            return concat(
                slice_text(span["resume"], span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )

        return concat(
            array_join(transform("cuts", render_segment), ""),
            slice_text(col("rest"), size(chars)),
        )

    def redact_text(text: Column) -> dict[str, Column]:
        # Unlike a substring, slicing a character array costs O(slice length) regardless of the offset.
        redacted = transform(array(split(text, "")), mask_spans)[0]
        return {"text": when(col("cuts").isNull(), text).otherwise(redacted)}

    return apply_text_edits(docs, edits, redact_text)
