"""A Parquet data lake of bronze records, partitioned by ingestion month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.dates import utc_midnight
from tillhouse.operators.summaries import count_distinct_ids
from tillhouse.sources.bronze import landing_month
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.tables import Table, unsorted_writes

LANDING_MONTH = "landing_month"


def monthly_lake(path: StoragePath) -> Table:
    return Table(path, partition_by=LANDING_MONTH)


def export_all(bronze: DataFrame, lake: Table) -> list[date]:
    """Overwrite the lake with all bronze rows and return the sorted start dates of the exported months."""
    months = sorted(
        month for (month,) in bronze.select(landing_month()).distinct().collect()
    )
    with unsorted_writes(bronze.sparkSession):
        lake.replace(bronze.select("*", landing_month()), months)
    return months


def export_months(bronze: DataFrame, lake: Table, months: Sequence[date]) -> None:
    """Overwrite the partitions for the given month start dates, leaving all other partitions untouched."""
    if not months:
        return
    # A range filter on the raw column allows predicate pushdown; a filter on the derived month does not.
    start = utc_midnight(lit(min(months)))
    end = utc_midnight(add_months(lit(max(months)), 1))
    in_range_df = bronze.where(
        (col("_extracted_at") >= start) & (col("_extracted_at") < end)
    )
    export_df = in_range_df.select("*", landing_month()).where(
        col(LANDING_MONTH).isin(list(months))
    )
    with unsorted_writes(bronze.sparkSession):
        lake.replace_partitions(export_df, months)


def monthly_line_totals(lake: Table) -> DataFrame:
    """Aggregate order lines by month into `row_count`, distinct counts `raw_ids` and `line_ids`, and `price_sum`."""
    lines = lake.read().withColumn(LANDING_MONTH, col(LANDING_MONTH).cast("date"))
    metrics = lines.groupBy(LANDING_MONTH).agg(
        count("*").alias("row_count"), F.sum("unit_price").alias("price_sum")
    )
    for column, name in (("_raw_id", "raw_ids"), ("order_item_id", "line_ids")):
        distinct_counts = count_distinct_ids(
            lines, column, [LANDING_MONTH]
        ).withColumnRenamed("n_ids", name)
        metrics = metrics.unionByName(distinct_counts, allowMissingColumns=True)
    totals = [
        or_zero(F.max(name)).alias(name)
        for name in ("row_count", "raw_ids", "line_ids", "price_sum")
    ]
    return metrics.groupBy(LANDING_MONTH).agg(*totals)


def append_new_records(batch: DataFrame, lake: Table) -> None:
    """Deduplicate the batch and append the records whose `_raw_id` is not already in the lake.

    Duplicates share an ingestion timestamp, so only the batch's month partitions and time range are
    scanned. Deduplicating against the lake avoids an unbounded state store.
    """
    lake.recover()
    extracted_micros = unix_micros("_extracted_at")
    time_ranges = (
        batch.groupBy(landing_month())
        .agg(
            F.min(extracted_micros).alias("first"),
            F.max(extracted_micros).alias("last"),
        )
        .collect()
    )
    months = [row[LANDING_MONTH] for row in time_ranges]
    new_records = batch.distinct()
    if time_ranges and lake.exists():
        bounds = min(row["first"] for row in time_ranges), max(
            row["last"] for row in time_ranges
        )
        in_range = col("_extracted_at").between(
            *[timestamp_micros(lit(bound)) for bound in bounds]
        )
        new_records = new_records.join(
            lake.read_partitions(months).where(in_range), "_raw_id", "left_anti"
        )
    lake.append(new_records.select(*batch.columns, landing_month()), months)
