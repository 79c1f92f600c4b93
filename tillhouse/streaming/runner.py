"""Helpers for streaming from a landing directory and running queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.storage.paths import StoragePath

MAX_FILES_PER_BATCH = 10_000
# Spark silently skips files more than `maxFileAge` older than the newest file, so this limit must never be reached.
_UNLIMITED_FILE_AGE = "10000000d"


def read_landing_stream(
    spark: SparkSession,
    landing_dir: StoragePath | str,
    schema: StructType | str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a directory's Parquet files regardless of age. A large backlog is split into multiple micro-batches."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(str(landing_dir))


def run_available_now(writer: DataStreamWriter, checkpoint: StoragePath | str) -> None:
    """Run a streaming query until it has processed all data that was available when it started."""
    query = (
        writer.option("checkpointLocation", str(checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: StoragePath | str,
) -> None:
    """Call `apply_batch` with each available micro-batch and its ID. A failed batch is replayed on restart."""
    run_available_now(stream_df.writeStream.foreachBatch(apply_batch), checkpoint)
