"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its distinct words and word stems. In addition to a weight per term, the model learns pairwise
interactions that a linear model cannot express, such as an insult co-occurring with the mention of a group.

Spark counts the terms in the labelled texts and selects the most predictive and the most frequent as features.
Training uses iterative parameter mixing (McDonald et al. 2010): a copy of the current model is trained on each
bounded-size shard, and Spark averages the resulting parameters.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    columns,
    distinct,
    chunk_by_text_bytes,
)
from tillhouse.llm.documents import sample_labelled_texts, select_texts
from tillhouse.llm.factorization import FactorizationMachine
from tillhouse.llm.hashing import TokenizedTexts
from tillhouse.storage.scratch import materialize, releasing_shuffles

MAX_EXAMPLES = 50_000
MODEL_TERMS = 8192
RANK = 8
EPOCHS = 3
TERMS_PER_SHARD = 4_000_000

_STEM_BYTES = 5
_TERM_BITS = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms and a factorization machine whose features are indices into it."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rank: int = RANK,
    terms_per_shard: int = TERMS_PER_SHARD,
) -> ToxicityModel:
    """Fit a model on the full texts of up to `max_examples` rows sampled from `labels` (`doc_id`, `toxic`).

    Null labels are ignored, and a document with conflicting labels counts as toxic. Duplicate documents count as
    separate examples. With no examples, every text scores 0.01. With `rank` 0 the model is linear.
    """
    labels_by_doc = labels.where("toxic is not null").groupBy("doc_id")
    sample = sample_labelled_texts(
        docs,
        labels_by_doc.agg((F.max("toxic") == 1).cast("int").alias("label")),
        max_examples,
    )
    with releasing_shuffles(docs.sparkSession):
        examples = materialize(
            sample.mapInArrow(
                _with_terms, "doc_id bigint, label int, terms array<bigint>"
            )
        )
        num_examples, num_toxic, total_terms = (
            examples.agg(count("*"), F.sum("label"), F.sum(size("terms")))
            .fillna(0)
            .first()
        )
        base_rate = (num_toxic + 0.01) / (num_examples + 1)
        terms, learning_rates = _select_terms(examples, base_rate)
        model = ToxicityModel(
            terms, FactorizationMachine.untrained(len(terms), rank, base_rate)
        )
        for seed in range(EPOCHS if total_terms else 0):
            model = _train_epoch(
                model,
                examples,
                learning_rates,
                math.ceil(total_terms / terms_per_shard),
                seed,
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of being toxic, for each row. Scores depend only on the text.

    Null and empty texts are scored from the bias term alone. Duplicate rows get identical scores.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            scores = model.machine.predict(
                _index_terms(_hash_terms(chunk["text"]), model.terms)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")


def _hash_terms(texts: pa.Array) -> RaggedArray:
    words = TokenizedTexts(texts)
    hashes = np.stack([words.hashes.values, words.stem_hashes(_STEM_BYTES).values]) >> (
        64 - _TERM_BITS
    )
    keys = distinct((words.hashes.owners << _TERM_BITS | hashes.view(np.int64)).ravel())
    return RaggedArray(
        keys & ((1 << _TERM_BITS) - 1),
        np.searchsorted(keys, np.arange(len(texts) + 1) << _TERM_BITS),
    )


def _with_terms(batches: Batches) -> Batches:
    for chunk in chunk_by_text_bytes(batches):
        yield chunk.select(["doc_id", "label"]).append_column(
            "terms", _hash_terms(chunk["text"]).to_lists()
        )


def _index_terms(doc_terms: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
    """Map each document's terms to their indices in `vocabulary`, ignoring out-of-vocabulary terms."""
    indices = (
        pc.index_in(doc_terms.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    matched_positions = np.flatnonzero(indices >= 0)
    return RaggedArray(
        indices[matched_positions],
        np.searchsorted(matched_positions, doc_terms.offsets),
    )


def _select_terms(
    examples: DataFrame, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's vocabulary and a relative learning rate for each term's linear weight.

    A term gets the full rate only if its association with the label exceeds the strongest expected by chance
    among the same number of neutral terms. Frequent terms are always included, as they may matter in interactions.
    """

    def compute_deviance(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / (col("texts") * expected_rate))
        )

    by_term = examples.select("label", explode("terms").alias("term")).groupBy("term")
    counts = by_term.agg(
        count("*").alias("texts"), F.sum("label").alias("toxic")
    ).where("texts > 1")
    g_statistic = compute_deviance(col("toxic"), base_rate) + compute_deviance(
        expr("texts - toxic"), 1 - base_rate
    )
    stats = materialize(counts.select("term", "texts", g_statistic.alias("evidence")))
    predictive, frequent = (
        stats.orderBy(desc(name), "term").limit(MODEL_TERMS // 2)
        for name in ("evidence", "texts")
    )
    terms, g_scores = columns(predictive.union(frequent).toArrow(), "term", "evidence")
    terms, first_indices = np.unique(terms, return_index=True)
    return (
        terms,
        np.minimum(g_scores[first_indices] / (2 * math.log(stats.count() + 2)), 1) ** 4,
    )


def _train_epoch(
    model: ToxicityModel,
    examples: DataFrame,
    learning_rates: np.ndarray,
    num_shards: int,
    seed: int,
) -> ToxicityModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features = _index_terms(
            RaggedArray.of_lists(shard["terms"].combine_chunks()), model.terms
        )
        parameters = model.machine.trained(
            features, shard["label"].to_numpy(), learning_rates, seed
        ).flatten()
        return pa.table({"place": np.arange(len(parameters)), "value": parameters})

    sharded = examples.withColumn(
        "shard", pmod(xxhash64(lit(seed), "doc_id"), num_shards).cast("int")
    )
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    shard_parameters = by_shard.applyInArrow(train_shard, "place bigint, value double")
    averaged = (
        shard_parameters.groupBy("place")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return ToxicityModel(
        model.terms, model.machine.with_parameters(averaged["value"].to_numpy())
    )
