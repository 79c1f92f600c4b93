"""Full refresh and incremental syncs from a source table to its bronze table.

The cursor is derived from the bronze table, and each batch is written atomically. There is no separate
state to lose, so a sync can be safely retried after a failure at any point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.operators.dedup import latest_per_key
from tillhouse.sources.bronze import METADATA_COLUMNS, to_bronze_rows, version_columns
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class BronzeState:
    rows: int = 0
    generation_id: int | None = None
    cursor: Any = None


@dataclass(frozen=True)
class SyncResult:
    """Result of an incremental sync: the prior state, extracted rows and, optionally, which keys already existed."""

    before: BronzeState
    extracted: DataFrame
    rows_extracted: int
    known_keys: DataFrame | None


def get_bronze_state(bronze: KeyedTable, cursor_col: str | None = None) -> BronzeState:
    """Recover a bronze table before a write and return its row count, generation and maximum `cursor_col` value."""
    bronze.recover()
    if not bronze.exists():
        return BronzeState()
    cursor_aggs = [F.max(cursor_col).alias("cursor")] if cursor_col else []
    stats = bronze.read().agg(
        count("*").alias("rows"),
        F.max("_generation_id").alias("generation_id"),
        *cursor_aggs
    )
    # Arrow preserves the time zone; a naive local timestamp could be ambiguous when DST ends.
    return BronzeState(**stats.toArrow().to_pylist()[0])


def sync_full_refresh(
    source: DataFrame, bronze: KeyedTable, extracted_at: datetime
) -> int:
    """Overwrite bronze with a source snapshot and return the new generation ID. Only this mode captures deletes."""
    generation_id = (get_bronze_state(bronze).generation_id or 0) + 1
    bronze.replace(to_bronze_rows(source, [bronze.key], extracted_at, generation_id))
    return generation_id


def sync_by_timestamp(
    source: DataFrame,
    bronze: KeyedTable,
    extracted_at: datetime,
    cursor_col: str = "updated_at",
    find_existing: bool = True,
) -> SyncResult:
    """Upsert source rows whose `cursor_col` is at or after the bronze high-water mark.

    Rows exactly at the cursor are re-read, because more may have been committed with that timestamp.
    Unchanged rows keep their existing version, so syncing an unchanged source writes nothing.
    If `find_existing` is False, the lookup of existing keys is skipped and `known_keys` is None.
    """
    bronze = bronze.opened()
    prior_state = get_bronze_state(bronze, cursor_col)
    changed_df = (
        source
        if prior_state.cursor is None
        else source.where(col(cursor_col) >= prior_state.cursor)
    )
    batch = extract_rows(changed_df, bronze, prior_state, extracted_at)
    result = SyncResult(
        prior_state,
        batch,
        batch.count(),
        _find_existing_keys(bronze, prior_state, batch) if find_existing else None,
    )
    _upsert(bronze, result, cursor_col)
    return result


def sync_by_id(
    source: DataFrame,
    bronze: KeyedTable,
    extracted_at: datetime,
    deduplicate: bool = False,
) -> SyncResult:
    """Append source rows whose ID exceeds the maximum in bronze, for tables without an update timestamp.

    Updates to older rows are not captured. Existing rows are left unchanged unless `deduplicate` is set,
    which keeps one row per key.
    """
    bronze = bronze.opened()
    prior_state = get_bronze_state(bronze, bronze.key)
    new_df = (
        source
        if prior_state.cursor is None
        else source.where(col(bronze.key) > prior_state.cursor)
    )
    batch = extract_rows(new_df, bronze, prior_state, extracted_at)
    result = SyncResult(
        prior_state, batch, batch.count(), batch.select(bronze.key).limit(0)
    )
    if deduplicate:
        _upsert(bronze, result, None)
    else:
        bronze.append(batch)
    return result


def sync_append_dedup(
    existing_df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    cursor_col: str | None,
    few_repeats: bool = False,
) -> DataFrame:
    """Return one row per non-null key, preferring the batch (current source state), then the latest existing row."""
    combined_df = existing_df.unionByName(
        batch.withColumn("_incoming", lit(True)), allowMissingColumns=True
    )
    return latest_per_key(
        combined_df, keys, ["_incoming", *version_columns(cursor_col)], few_repeats
    ).drop("_incoming")


def with_upsert_actions(
    df: DataFrame, upserts: DataFrame, existing_keys: DataFrame, key: str
) -> DataFrame:
    """Add an `action` column that labels each row of an upserted table as inserted, updated or kept."""
    updated_keys = existing_keys.select(key, lit("updated").alias("action"))
    actions = (
        upserts.select(key)
        .join(updated_keys, key, "left")
        .fillna({"action": "inserted"})
    )
    return df.join(actions, key, "left").fillna({"action": "kept"})


def extract_rows(
    source: DataFrame,
    bronze: KeyedTable,
    prior_state: BronzeState,
    extracted_at: datetime,
) -> DataFrame:
    """Materialize source rows as bronze rows in the current generation, so the live source is read only once."""
    generation_id = (
        1 if prior_state.generation_id is None else prior_state.generation_id
    )
    return materialize(
        to_bronze_rows(source, [bronze.key], extracted_at, generation_id)
    )


def _find_existing_keys(
    bronze: KeyedTable, prior_state: BronzeState, batch: DataFrame
) -> DataFrame:
    if not prior_state.rows:
        return batch.select(bronze.key).limit(0)
    return materialize(bronze.read_keys(batch).select(bronze.key).distinct())


def _upsert(bronze: KeyedTable, result: SyncResult, cursor_col: str | None) -> None:
    """Merge the batch into bronze. The first merge after a full load reads all rows, so few keys are duplicated."""

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        return sync_append_dedup(
            existing_df,
            result.extracted,
            [bronze.key],
            cursor_col,
            few_repeats=not bronze.is_partitioned(),
        )

    bronze.merge(
        result.extracted,
        merge_batch,
        ignore=METADATA_COLUMNS,
        size=result.before.rows + result.rows_extracted,
    )
