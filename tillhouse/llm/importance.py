"""Quality filtering by importance resampling (Xie et al. 2023, "Data Selection for Language Models").

The target data and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two generative models. Adding Gumbel noise to the log weights
and taking the top k gives a weighted sample of k documents without replacement.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    try_divide,
    when,
    width_bucket,
)

from tillhouse.llm.arrays import Batches, RaggedArray, chunk_by_text_bytes
from tillhouse.llm.documents import (
    sample_labelled_texts,
    select_texts,
    deterministic_uniform,
)
from tillhouse.llm.hashing import GOLDEN_RATIO_64, TokenizedTexts, ngram_hashes
from tillhouse.storage.scratch import materialize

BUCKET_BITS = 14
MAX_TARGET_DOCUMENTS = 50_000

# Replaces any token equal to the previous one, so keyword stuffing maps to one feature regardless of the word.
_REPEAT_MARKER = GOLDEN_RATIO_64

_PRIOR_COUNT = 20
_HISTOGRAM_BINS = 4096
_STRATA_PER_UNIT = 4


def count_ngrams(docs: DataFrame, bucket_bits: int = BUCKET_BITS) -> np.ndarray:
    """Count the n-grams in `docs` per hash bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for chunk in chunk_by_text_bytes(batches):
            for buckets in _ngram_buckets(chunk["text"], bucket_bits):
                counts += np.bincount(buckets.values, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = select_texts(docs).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
    )


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Return log(target probability / raw probability) for each bucket.

    The target model is smoothed towards the raw model to avoid overfitting a small target set.
    If there is no target text, all ratios are 1.
    """
    raw_counts = count_ngrams(raw, bucket_bits) + 1
    target_counts = count_ngrams(target, bucket_bits)
    raw_model = raw_counts / raw_counts.sum()
    target_model = (
        raw_model
        * (target_counts + _PRIOR_COUNT)
        / (raw_model * target_counts.sum() + _PRIOR_COUNT)
    )
    return np.log(target_model / target_model.sum() / raw_model)


def log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return `doc_id` and `log_weight` for each row. The weight is null for texts with no tokens."""
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_weights(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            unigrams, bigrams = _ngram_buckets(chunk["text"], bucket_bits)
            sums = sum(
                np.bincount(grams.owners, log_ratios[grams.values], len(chunk))
                for grams in (unigrams, bigrams)
            )
            weights = pa.array(sums, pa.float64(), mask=unigrams.lengths == 0)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": weights})

    return select_texts(docs).mapInArrow(
        compute_weights, "doc_id bigint, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a `gumbel_key` to the materialized `weights` and flag the rows with the `k` largest keys as `kept`.

    The noise is derived from `doc_id` and `seed`, so duplicate rows tie and are kept or rejected together,
    even if that exceeds `k`. Rows with a null weight are never kept.
    """
    keyed = weights.withColumn(
        "gumbel_key",
        col("log_weight") - log(-log(deterministic_uniform("doc_id", lit(seed)))),
    )
    threshold = (
        _kth_largest(keyed.select(col("gumbel_key").alias("value")).dropna(), k)
        if k > 0
        else None
    )
    return keyed.withColumn(
        "kept", coalesce(col("gumbel_key") >= lit(threshold), lit(False))
    )


def estimate_good_documents(weights: DataFrame, labels: DataFrame) -> int:
    """Estimate how many weighted documents are high quality from a labelled subset (`doc_id`, `good`, `votes`).

    The estimate is stratified by weight, so it is nearly exact when the weights separate the two classes.
    Strata with no votes use the rate of the nearest stratum with votes. With no votes at all, every document counts.
    """
    stratum = floor(asinh("log_weight") * _STRATA_PER_UNIT).alias("stratum")
    labelled = weights.dropna().join(labels, "doc_id", "left")
    positive_rate = try_divide(
        F.sum(col("good").cast("int") * col("votes")), F.sum("votes")
    )
    strata = sorted(labelled.groupBy(stratum).agg(count("*"), positive_rate).collect())
    rates = {
        stratum_id: rate for stratum_id, _, rate in strata if rate is not None
    } or {0: 1.0}
    return round(
        sum(
            size * rates[min(rates, key=lambda x: abs(x - stratum_id))]
            for stratum_id, size, _ in strata
        )
    )


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    bucket_bits: int = BUCKET_BITS,
    seed: int = 0,
) -> DataFrame:
    """Resample by importance weight, returning `doc_id`, `log_weight`, `gumbel_key` and `kept` for each row.

    The raw model is fitted on all documents. The target model is fitted on half of those labelled `quality` 1,
    up to `max_target_documents`. The held-out labels estimate the number of high-quality documents, which is the
    default for `k`; including training documents would bias that estimate.

    Null labels are ignored, and conflicting labels for a document resolve to the minimum. Null, empty and blank
    texts get a null weight and are rejected. Duplicate rows are preserved in the output. They also count towards
    the raw model, so a text that is frequent in the corpus but absent from the target is down-weighted.
    """
    doc_labels = (
        labels.where("quality is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    is_train = col("good") & (deterministic_uniform(lit("target"), "doc_id") < 0.5)
    target = sample_labelled_texts(
        docs, doc_labels.where(is_train), max_target_documents
    )
    weights = materialize(log_weights(docs, fit_log_ratios(docs, target, bucket_bits)))
    holdout = doc_labels.where(~is_train).withColumn(
        "votes", when(col("good"), 2).otherwise(1)
    )
    return gumbel_top_k(
        weights, estimate_good_documents(weights, holdout) if k is None else k, seed
    )


def _ngram_buckets(texts: pa.Array, bucket_bits: int) -> list[RaggedArray]:
    tokens = TokenizedTexts(texts, punctuation=True).hashes
    is_repeat = np.zeros(len(tokens.values) + 1, bool)
    is_repeat[1:-1] = tokens.values[1:] == tokens.values[:-1]
    is_repeat[tokens.offsets] = False
    unigrams = RaggedArray(
        np.where(is_repeat[:-1], _REPEAT_MARKER, tokens.values), tokens.offsets
    )
    ngrams = unigrams, ngram_hashes(unigrams, 2)
    return [
        RaggedArray(
            (hashes.values >> (64 - bucket_bits)).view(np.int64), hashes.offsets
        )
        for hashes in ngrams
    ]


def _kth_largest(values: DataFrame, k: int) -> float | None:
    """Return the exact k-th largest `value`, or the minimum if there are fewer. Refines histograms to avoid a sort."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low != high:
        bin_index = width_bucket("value", lit(low), lit(high), _HISTOGRAM_BINS)
        by_bin = values.where(col("value").between(low, high)).groupBy(bin_index)
        bins = sorted(by_bin.agg(count("*"), F.min("value"), F.max("value")).collect())
        _, size, low, high = bins.pop()
        while k > size and bins:
            k -= size
            _, size, low, high = bins.pop()
    return low
