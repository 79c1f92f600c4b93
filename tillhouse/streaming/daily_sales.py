"""Daily sales, updated incrementally from streams of bronze orders and order lines.

A stream-stream join is not suitable: an order may arrive arbitrarily long after its lines, and a newer version
must retract an older one's contribution. Instead, the latest orders and lines are kept in keyed tables, and the
metrics are partitioned by order ID range. Each micro-batch recomputes only the ranges it can affect. Metrics are
overwritten rather than incremented, so every step is idempotent and safe to retry after a failure.
"""

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct
from pyspark.sql.types import StructType

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum
from tillhouse.models.gold import line_amount, aggregate_lines_by_order
from tillhouse.session import run_concurrently
from tillhouse.shop import ORDER_ITEMS, ORDERS
from tillhouse.sources.bronze import version_columns
from tillhouse.storage.keyed import ROWS_PER_RANGE, KeyedTable, KeyRanges
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.scratch import held_on_disk
from tillhouse.storage.tables import Table
from tillhouse.streaming.runner import for_each_batch

_INGEST_METADATA_SCHEMA = "_raw_id string, _extracted_at timestamp"
_ORDERS_SCHEMA = (
    f"{_INGEST_METADATA_SCHEMA}, order_id bigint, order_date date, updated_at timestamp"
)
_ORDER_LINES_SCHEMA = f"{_INGEST_METADATA_SCHEMA}, order_item_id bigint, order_id bigint, quantity bigint, unit_price decimal(38,10)"
_RANGE_LINKS_SCHEMA = (
    "first_line bigint, last_line bigint, first_order bigint, last_order bigint"
)
_METRICS_SCHEMA = f"order_date date, line_count bigint, order_count bigint, sales_amount {MONEY_TOTAL_TYPE}"


class DailySales:
    """Daily sales job. Its metrics, state tables and checkpoint must stay together, so they share a directory."""

    def __init__(self, base_dir: StoragePath, rows_per_range: int = ROWS_PER_RANGE):
        self._orders = KeyedTable(
            base_dir / "orders", ORDERS.key, _ORDERS_SCHEMA, rows_per_range
        )
        self._lines = KeyedTable(
            base_dir / "lines", ORDER_ITEMS.key, _ORDER_LINES_SCHEMA, rows_per_range
        )
        # Maps line ID spans to all order ID spans they have referenced. Both IDs increase over time, so it stays small.
        self._links = Table(base_dir / "links", _RANGE_LINKS_SCHEMA)
        self._figures = Table(
            base_dir / "figures", _METRICS_SCHEMA, partition_by="order_range"
        )
        self._checkpoint = base_dir / "checkpoint"

    def run(self, orders: DataFrame, lines: DataFrame) -> None:
        """Process all available data from both streams in one query, so that they share a checkpoint."""
        union_df = orders.withColumn("is_order", lit(True)).unionByName(
            lines.withColumn("is_order", lit(False)), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.apply_batch(batch_df.where("is_order"), batch_df.where("not is_order"))

        for_each_batch(
            union_df.select("is_order", *_names(_ORDERS_SCHEMA, _ORDER_LINES_SCHEMA)),
            process_batch,
            self._checkpoint,
        )

    def read(self) -> DataFrame:
        """Return one row of sales metrics for each order date that has order lines."""
        sums = [
            F.sum(name).alias(name)
            for name in ("line_count", "order_count", "sales_amount")
        ]
        return self._figures.read().groupBy("order_date").agg(*sums)

    def apply_batch(self, orders: DataFrame, lines: DataFrame) -> None:
        """Upsert new bronze orders and lines into the state tables, then recompute the affected metrics."""
        for table in (self._orders, self._lines, self._links, self._figures):
            table.recover()
        orders, lines = orders.select(_names(_ORDERS_SCHEMA)), lines.select(
            _names(_ORDER_LINES_SCHEMA)
        )
        # Spark applies no pruning to a micro-batch, so without caching each action would rescan both tables' files.
        with held_on_disk(orders), held_on_disk(lines):
            order_ranges, line_ranges = run_concurrently(
                orders.sparkSession,
                lambda: self._orders.upsert(
                    orders, version_columns(ORDERS.change_time)
                ),
                lambda: self._lines.upsert(
                    lines, version_columns(ORDER_ITEMS.change_time)
                ),
            )
            links = self._record_links(lines)
        stale_ranges = sorted(
            {
                *order_ranges,
                *self._ranges_cut_since(),
                *_get_linked_ranges(links, "line_range", line_ranges),
            }
        )
        self._recompute(
            stale_ranges, _get_linked_ranges(links, "order_range", stale_ranges)
        )

    def _record_links(self, lines: DataFrame) -> DataFrame:
        """Merge the links from `lines` into the link table and return all current (line range, order range) pairs."""
        line_ranges = self._lines.ranges()
        order_ranges = self._orders.ranges()
        new_links = lines.select(
            ORDER_ITEMS.key, ORDER_ITEMS.key, ORDERS.key, ORDERS.key
        )
        links = self._links.read().union(new_links).dropna()
        min_line, max_line, min_order, max_order = map(col, links.columns)
        range_pair = struct(
            line_ranges.holding(min_line), order_ranges.holding(min_order)
        ).alias("cell")
        merged_df = links.groupBy(range_pair).agg(
            F.min(min_line), F.max(max_line), F.min(min_order), F.max(max_order)
        )
        stored_df = self._links.replace(merged_df.drop("cell").toDF(*links.columns))
        by_line = stored_df.withColumn(
            "line_range", explode(line_ranges.between(min_line, max_line))
        )
        return by_line.select(
            "line_range",
            explode(order_ranges.between(min_order, max_order)).alias("order_range"),
        )

    def _ranges_cut_since(self) -> set[int]:
        """Return the order ranges without metrics yet, plus the parent ranges whose metrics still include them."""
        metric_bounds = KeyRanges(map(int, self._figures.partitions())).bounds
        new_bounds = set(self._orders.ranges().bounds).difference(metric_bounds)
        return new_bounds | {
            metric_bounds[bisect_right(metric_bounds, bound) - 1]
            for bound in new_bounds
        }

    def _recompute(self, order_ranges: list[int], line_ranges: list[int]) -> None:
        orders = self._orders.read_ranges(order_ranges).where("order_date is not null")
        # Unlike the cast in silver, rounding cannot fail on an invalid price that a later batch will supersede.
        lines = self._lines.read_ranges(line_ranges).withColumn(
            "unit_price", F.round("unit_price", 2)
        )
        order_sales = orders.join(
            aggregate_lines_by_order(lines.select("*", line_amount())), "order_id"
        )
        order_range = (
            self._orders.ranges().holding(col("order_id")).alias("order_range")
        )
        metrics = order_sales.groupBy(order_range, "order_date").agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("order_count"),
            money_sum("sales_amount").alias("sales_amount"),
        )
        self._figures.replace_partitions(metrics, order_ranges)


def _names(*schemas: str) -> list[str]:
    return list(
        dict.fromkeys(
            name for schema in schemas for name in StructType.fromDDL(schema).names
        )
    )


def _get_linked_ranges(
    links: DataFrame, range_column: str, ranges: list[int]
) -> list[int]:
    """Return the distinct ranges linked to the given `ranges` of `range_column`."""
    linked_df = (
        links.where(col(range_column).isin(ranges)).drop(range_column).distinct()
    )
    return [bound for (bound,) in linked_df.collect()]
