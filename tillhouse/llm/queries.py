"""Queries that run each corpus operator on the full tables in a data directory, returning digests instead of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)
from tillhouse.llm.documents import select_text_bytes, text_or_empty
from tillhouse.llm.embedding_dedup import group_similar_embeddings
from tillhouse.llm.importance import resample_by_quality
from tillhouse.llm.line_dedup import deduplicate_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pii.candidates import CANDIDATE_GENERATORS
from tillhouse.llm.pii.planting import generate_synthetic_examples
from tillhouse.llm.pii.redaction import detect_pii, fit_span_model
from tillhouse.llm.sharding import assign_shards, rendezvous_shard
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.suffix_dedup import remove_repeated_substrings
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.sources.folder import read_table, read_tables

SHARDS = 40
RECORD_HEADER_BYTES = 16
TOXICITY_THRESHOLD = 0.3


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labeled high quality, and whether it is sampled."""
    return resample_by_quality(*read_tables(spark, data_dir, "documents", "labels"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% marked `held_out`."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removed byte count and remaining text digest."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's location in the training sequences, with a checksum of its token IDs."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_id", "device"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    cleaned = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, and overlap with its best match."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return summarize_contamination(docs, find_benchmark_matches(docs, benchmark))


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment across 40 equally weighted shards, and its shard after scaling to 41."""
    records = select_text_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length("text").cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", [1] * (SHARDS + 1))
    return assign_shards(records, "doc_id", [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the spans marked `certain`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    detections = detect_pii(docs, fit_span_model(generate_synthetic_examples(docs)))
    return detections.withColumn(
        "certain", F.filter("spans", lambda s: s["certain"])
    ).select(
        "doc_id",
        *[
            count_certain_spans(generator.kind)
            for generator in CANDIDATE_GENERATORS
            if generator.certain
        ],
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
