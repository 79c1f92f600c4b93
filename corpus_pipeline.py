"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, from which it may read
`labels` or `benchmark`. All stages except the last preserve the input schema. Each result is materialized
before the next stage reads it, so losing an executor recomputes at most part of one stage.

Every stage drops rows with a null `doc_id` and accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillhouse.llm.decontamination import find_benchmark_matches
from tillhouse.llm.documents import exclude_documents
from tillhouse.llm.importance import resample_by_quality
from tillhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.folder import read_table
from tillhouse.storage.scratch import materialize, releasing_shuffles


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, dropping null and blank texts. Duplicate rows are kept or dropped together."""
    scored_df = resample_by_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(
        docs, materialize(scored_df.where("not kept").select("doc_id"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents and recompute `n_chars`. Documents that become empty are kept."""
    cleaned_df = apply_bitmaps(docs, materialize(build_keep_bitmaps(docs)))
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest `doc_id`. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including their duplicate rows. Null and empty texts are kept."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence pieces with their token IDs. An empty text yields one token; duplicate rows count once."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality", select_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
