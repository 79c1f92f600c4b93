"""Repair drift between a bronze table and its source without the cost of a full refresh.

Both tables are compared in full, but only the rows that differ are loaded, and only their key ranges are rewritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.quality.reconcile import find_sync_drift
from tillhouse.shop import Entity
from tillhouse.sources.sync import extract_rows, sync_by_timestamp
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize


def repair_bronze(
    source: DataFrame, bronze: KeyedTable, entity: Entity, extracted_at: datetime
) -> DataFrame:
    """Sync incrementally, then delete or reload the rows that the cursor misses. Return the detected drift."""
    bronze.recover()
    drift = materialize(find_sync_drift(source, bronze.read(), entity))
    sync_result = sync_by_timestamp(source, bronze, extracted_at, entity.change_time)
    rows_to_reload = source.join(drift, entity.key, "left_semi")
    bronze.apply(
        extract_rows(rows_to_reload, bronze, sync_result.before, extracted_at),
        replacing=drift,
    )
    return drift
