"""Append-only streams for ingesting source rows into bronze and deduplicating bronze records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, xxhash64

from tillhouse.sources.bronze import to_bronze_rows
from tillhouse.sources.lake import append_new_records
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.tables import PARQUET_OPTIONS, Table
from tillhouse.streaming.runner import run_available_now, for_each_batch


def stream_bronze(
    source_df: DataFrame,
    key: str,
    target: StoragePath,
    checkpoint: StoragePath,
    generation_id: int = 1,
) -> None:
    """Append a stream of source rows to a bronze directory. Spark's file sink guarantees exactly-once writes."""
    # A micro-batch may contain multiple versions of a key, so include a hash of the row.
    id_columns = [key, F.hex(xxhash64(*source_df.columns))]
    # In a stream, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    bronze_df = to_bronze_rows(
        source_df, id_columns, current_timestamp(), generation_id
    )
    run_available_now(
        bronze_df.writeStream.format("parquet").options(
            path=str(target), **PARQUET_OPTIONS
        ),
        checkpoint,
    )


def stream_deduplicate(
    records: DataFrame, lake: Table, checkpoint: StoragePath
) -> None:
    """Append streamed bronze records to a monthly lake table, dropping duplicates however late they arrive."""
    for_each_batch(
        records, lambda batch_df, _: append_new_records(batch_df, lake), checkpoint
    )
