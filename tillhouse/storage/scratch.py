"""Intermediate results, mostly written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.paths import StoragePath
from tillhouse.storage.tables import PARQUET_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_dir(spark: SparkSession, label: str) -> StoragePath:
    """Create a directory under the checkpoint root that is deleted when the Spark application exits."""
    return StoragePath(spark, _get_checkpoint_root(spark)).make_temporary_folder(
        f"tillhouse-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Unlike a checkpoint, a written table gives Spark accurate size statistics for planning downstream joins.
    """
    path = str(create_scratch_dir(df.sparkSession, "step") / "rows")
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held_on_disk(df: DataFrame) -> Iterator[None]:
    """Persist `df` to executor disk for the duration of the block, so that its queries compute it only once.

    Unlike `materialize`, this leaves no files behind, so it is safe to use for every micro-batch. Partitions
    cached on a lost executor are recomputed.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        df.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query in the block completes.

    A job with many materialized steps then needs disk space only for its largest step, not all steps combined.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
