"""Sync audits based on bronze ingestion metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    unix_micros,
    when,
)

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.dates import SECONDS_PER_HOUR
from tillhouse.functions.strict_json import parse_object
from tillhouse.shop import Entity
from tillhouse.sources.bronze import landing_day, landing_month

# Syncs run nightly, so a change that takes longer than this to arrive was missed by at least one sync.
LATE_AFTER_HOURS = 48


def audit_syncs(bronze: DataFrame) -> DataFrame:
    """Count landed, replayed, changed-in-transit and unparseable-`_meta` rows per `table_name` and landing day."""
    # A sync has few distinct `_meta` values, so parse them after grouping. Duplicates of a record match on
    # every column and fall into the same group, so the distinct counts are additive.
    by_meta = bronze.groupBy("table_name", landing_day(), "_meta").agg(
        F.count("*").alias("rows"), count_distinct("_raw_id").alias("records")
    )
    parsed = by_meta.withColumn(
        "changes", array_size(parse_object("_meta", "changes array<string>")["changes"])
    )
    row_count = col("rows")
    return parsed.groupBy("table_name", "landing_day").agg(
        F.sum(row_count).alias("landed_rows"),
        F.sum(row_count - col("records")).alias("replayed_rows"),
        or_zero(F.sum(when(col("changes") > 0, row_count))).alias("changed_rows"),
        or_zero(F.sum(when(isnull("changes"), row_count))).alias("unreadable_rows"),
    )


def audit_row_counts(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return one row that breaks `landed_rows` down into rows dropped by silver, by reason, and `current_rows`."""
    records = bronze.groupBy(entity.key, "_raw_id").agg(F.count("*").alias("rows"))
    per_key = records.groupBy(entity.key).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("versions")
    )
    has_key = isnotnull(entity.key)
    row_count = col("rows")
    version_count = col("versions")
    counts = {
        "landed_rows": row_count,
        "null_key_rows": when(~has_key, row_count),
        "replayed_rows": when(has_key, row_count - version_count),
        "superseded_rows": when(has_key, version_count - 1),
        "current_rows": when(has_key, 1),
    }
    return per_key.agg(
        *[or_zero(F.sum(count)).alias(name) for name, count in counts.items()]
    )


def measure_ingestion_latency(
    bronze: DataFrame, entity: Entity, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Summarize latency from source change to bronze, grouped by the month each record version first landed."""
    valid_rows = bronze.dropna(subset=[entity.key, entity.change_time])
    versions = valid_rows.groupBy(entity.key, entity.change_time).agg(
        F.min("_extracted_at").alias("_extracted_at")
    )
    latency_hours = (unix_micros("_extracted_at") - unix_micros(entity.change_time)) / (
        SECONDS_PER_HOUR * 1e6
    )
    return versions.groupBy(landing_month()).agg(
        F.count("*").alias("versions"),
        count_if(latency_hours > late_after_hours).alias("late_versions"),
        avg(latency_hours).alias("mean_hours"),
        F.max(latency_hours).alias("max_hours"),
    )
