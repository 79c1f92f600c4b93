"""Build and load the lakehouse layers. Tables within a layer are written concurrently."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from tillhouse.models import gold, silver
from tillhouse.models.star import DerivedStar
from tillhouse.operators.literals import literal_table
from tillhouse.operators.unions import union_all
from tillhouse.quality.comparisons import compare_row_counts
from tillhouse.quality.layer_tests import ColumnTests
from tillhouse.quality.suite import run_checks
from tillhouse.session import map_concurrently
from tillhouse.shop import ENTITIES, Entity
from tillhouse.sources.sync import (
    SyncResult,
    sync_by_id,
    sync_by_timestamp,
    sync_full_refresh,
)
from tillhouse.storage.lakehouse import Lakehouse

Tables = Mapping[str, DataFrame]

_REFRESH_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, raw_ids bigint, "
    "keys_added bigint, keys_removed bigint, generation_id bigint"
)
_SYNC_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_extracted bigint, "
    "keys_inserted bigint, keys_updated bigint, rows_after bigint"
)


def silver_models(
    bronze: Callable[[Entity], DataFrame], few_repeats: bool = True
) -> dict[str, DataFrame]:
    """Return the five silver models by name, defined lazily over each entity's stored bronze table.

    `few_repeats` assumes few duplicate keys, as is the case after a sync. If bronze retains every version,
    disabling it saves two scans.
    """
    return {
        silver.model_name(entity.name): silver.stage(
            bronze(entity), entity, few_repeats
        )
        for entity in ENTITIES
    }


def build_gold_models(
    get_silver: Callable[[Entity], DataFrame],
) -> dict[str, DataFrame]:
    """Return the four gold models by name, defined lazily over each entity's silver model."""
    star = DerivedStar(get_silver)
    return {name: getattr(star, name) for name in gold.MODEL_NAMES}


def write_layer(
    lakehouse: Lakehouse, layer: str, tables: Tables
) -> dict[str, DataFrame]:
    """Overwrite the given tables in a layer, and return the stored tables by name."""
    stored = map_concurrently(
        lakehouse.spark,
        lambda name: lakehouse.materialize_table(tables[name], layer, name),
        tables,
    )
    return dict(zip(tables, stored, strict=True))


def build_test_report(tables: Tables, tests: ColumnTests) -> DataFrame:
    """Return each test's failure count and `passed` flag, along with the row count of its model."""
    row_counts = union_all(
        table.agg(lit(name).alias("model"), count("*").alias("model_rows"))
        for name, table in tables.items()
    )
    results = (
        run_checks(tests)
        .withColumn("passed", ~col("should_error"))
        .join(row_counts, "model")
    )
    return results.select(
        "model", "column_name", "test_name", "failures", "passed", "model_rows"
    )


def sync_entity(
    lakehouse: Lakehouse,
    entity: Entity,
    source: DataFrame,
    extracted_at: datetime,
    find_known: bool = True,
) -> SyncResult:
    """Incrementally sync one bronze table, leaving one row per key.

    The cursor is the change timestamp if the entity has one, otherwise its id.
    See `sync_by_timestamp` for `find_known`.
    """
    bronze = lakehouse.bronze(entity)
    if entity.change_time:
        return sync_by_timestamp(
            source, bronze, extracted_at, entity.change_time, find_known
        )
    return sync_by_id(source, bronze, extracted_at, deduplicate=True)


def sync_bronze(
    lakehouse: Lakehouse, source: Tables, extracted_at: datetime
) -> DataFrame:
    """Incrementally sync all five bronze tables, and report row, insert and update counts."""

    def sync_and_count(entity: Entity) -> tuple:
        result = sync_entity(lakehouse, entity, source[entity.name], extracted_at)
        extracted = result.rows_extracted
        updated = result.known_keys.count()
        rows_after = lakehouse.bronze(entity).read().count()
        return (
            entity.name,
            result.before.rows,
            extracted,
            extracted - updated,
            updated,
            rows_after,
        )

    return literal_table(
        lakehouse.spark,
        map_concurrently(lakehouse.spark, sync_and_count, ENTITIES),
        _SYNC_REPORT_SCHEMA,
    )


def refresh_bronze(
    lakehouse: Lakehouse, source: Tables, extracted_at: datetime
) -> DataFrame:
    """Fully refresh all five bronze tables from the source snapshot, and report added and removed key counts."""

    def refresh_and_count(entity: Entity) -> tuple:
        bronze = lakehouse.bronze(entity)
        snapshot = source[entity.name]
        bronze.recover()
        key_counts = compare_row_counts(
            bronze.read() if bronze.exists() else snapshot.limit(0),
            snapshot,
            [entity.key],
        )
        rows_before, added, removed = key_counts.agg(
            zeroifnull(F.sum("count_a")),
            count_if(isnull("count_a")),
            count_if(isnull("count_b") & isnotnull(entity.key)),
        ).first()
        generation_id = sync_full_refresh(snapshot, bronze, extracted_at)
        rows_after, raw_ids = (
            bronze.read().agg(count("*"), count_distinct("_raw_id")).first()
        )
        return (
            entity.name,
            rows_before,
            rows_after,
            raw_ids,
            added,
            removed,
            generation_id,
        )

    rows = map_concurrently(lakehouse.spark, refresh_and_count, ENTITIES)
    return literal_table(lakehouse.spark, rows, _REFRESH_REPORT_SCHEMA)
