"""Tests that streaming results match the batch models regardless of arrival order or interruptions."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.support import (
    utc_datetime,
    to_multiset,
    crashing,
    list_data_files,
    create_bronze_df,
    rows,
)
from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.dates import date_from_key
from tillhouse.jobs import streams
from tillhouse.models import gold, silver
from tillhouse.shop import ORDER_ITEMS, ORDERS
from tillhouse.sources.bronze import get_latest_rows, landing_day
from tillhouse.sources.folder import read_table, read_tables
from tillhouse.storage.keyed import KeyedTable
from tillhouse.streaming.daily_sales import DailySales
from tillhouse.streaming.quality_gate import QualityGate, get_payment_verdict

NUM_BATCHES = 3


@pytest.fixture
def run_shuffled(spark, odd_data, tmp_path):
    """Return a runner that lands tables in random batches and runs a job after each. Every batch is replayed once.

    The last batch is a backfill whose files have a modification time in 1970.
    """

    def run(job, *table_names):
        landing_dir = tmp_path / "landing"
        root = tmp_path / "root"
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                table = pq.read_table(Path(odd_data) / f"{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(len(table)), len(table)
                )
                file = landing_dir / f"{name}.parquet" / f"{batch_id}.parquet"
                file.parent.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[batch_id::NUM_BATCHES]), file
                )
                if batch_id == NUM_BATCHES - 1:
                    os.utime(file, (1, 1))
            job(spark, str(landing_dir), str(root))
            # Delete the commit marker so that Spark treats the batch as incomplete and replays it.
            [commit_marker] = root.glob(f"streams/*/checkpoint/commits/{batch_id}")
            commit_marker.unlink()
            commit_marker.with_name(f".{batch_id}.crc").unlink()
        return job(spark, str(landing_dir), str(root))

    return run


def aggregate_daily_sales(orders_df, order_items_df):
    fact_df = gold.sales_lines(
        silver.stg_order_items(order_items_df), silver.stg_orders(orders_df)
    ).where("date_key is not null")
    return fact_df.groupBy(date_from_key("date_key")).agg(
        count("*"), count_distinct("order_id"), money_sum("line_amount")
    )


def test_source_rows_are_ingested_exactly_once(spark, odd_data, run_shuffled):
    bronze_df = run_shuffled(streams.stream_bronze, "src_order_items")
    source_df = read_table(spark, odd_data, "src_order_items")
    assert rows(bronze_df, *ORDER_ITEMS.columns) == rows(source_df)
    assert (
        len(rows(bronze_df.dropna(subset="_extracted_at"), "_raw_id"))
        == source_df.count()
    )


def test_deduplicates_across_batches(spark, odd_data, run_shuffled):
    deduplicated_df = run_shuffled(streams.stream_drop_replays, "raw_order_items")
    assert rows(deduplicated_df) == rows(
        read_table(spark, odd_data, "raw_order_items").distinct(),
        *deduplicated_df.columns,
    )


def test_upsert_ignores_late_arriving_older_versions(spark, odd_data, run_shuffled):
    current_df = run_shuffled(streams.stream_upsert, "raw_orders")
    assert rows(current_df) == rows(
        get_latest_rows(read_table(spark, odd_data, "raw_orders"), ORDERS),
        *current_df.columns,
    )


def test_streaming_dimension_matches_batch_dimension(spark, odd_data, run_shuffled):
    expected_df = gold.dim_customer(
        silver.stg_customers(read_table(spark, odd_data, "raw_customers"))
    )
    assert rows(run_shuffled(streams.stream_dim_customer, "raw_customers")) == rows(
        expected_df
    )


def test_streaming_daily_sales_match_fact_table(spark, odd_data, run_shuffled):
    table_names = ("raw_orders", "raw_order_items")
    expected_df = aggregate_daily_sales(*read_tables(spark, odd_data, *table_names))
    assert rows(run_shuffled(streams.stream_daily_sales, *table_names)) == rows(
        expected_df
    )


def test_quality_gate_routes_each_row_exactly_once(
    spark, odd_data, folder, run_shuffled
):
    counts_df = run_shuffled(streams.stream_quality_gate, "raw_payments")
    gate = QualityGate(folder / "root/streams/checked_payments", get_payment_verdict())
    validated_df = read_table(spark, odd_data, "raw_payments").withColumn(
        "verdict", get_payment_verdict()
    )
    assert rows(counts_df) == rows(
        validated_df.groupBy(landing_day(), "verdict").count()
    )
    assert rows(gate.valid.read(), "_raw_id") == rows(
        validated_df.where("verdict = 'valid'"), "_raw_id"
    )
    assert rows(gate.quarantine.read(), *validated_df.columns) == rows(
        validated_df.where("verdict != 'valid'")
    )


def test_small_streaming_batch_rewrites_few_files(spark, large_data, tmp_path):
    orders = pq.read_table(Path(large_data) / "raw_orders.parquet")
    landing_dir = tmp_path / "raw_orders.parquet"
    landing_dir.mkdir()
    file_listings = []
    for batch_id, batch in enumerate([orders[:-20], orders[-20:]]):
        pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
        streams.stream_upsert(spark, str(tmp_path), str(tmp_path / "root"))
        file_listings.append(
            list_data_files(tmp_path / "root/streams/current_orders/table")
        )
    assert 0 < len(file_listings[0] - file_listings[1]) < len(file_listings[0]) / 2


class TestDailySalesOverManyRanges:
    @pytest.fixture
    def sales(self, spark, folder):
        """Load three orders into three key ranges. The first order's items span two ranges."""
        sales = DailySales(folder, rows_per_range=1)
        orders = [
            {"order_id": 10 * day, "order_date": utc_datetime(day).date()}
            for day in (1, 2, 3)
        ]
        order_items = [
            {"order_item_id": item_id, "order_id": order_id}
            for item_id, order_id in ((1, 10), (11, 10), (21, 20), (31, 30))
        ]
        sales.apply_batch(
            create_bronze_df(spark, ORDERS, *orders),
            create_bronze_df(spark, ORDER_ITEMS, *order_items),
        )
        return sales

    @staticmethod
    def figures(sales):
        return rows(sales.read(), F.day("order_date"), "line_count", "order_count")

    def test_reassigning_item_removes_stale_totals_and_preserves_other_ranges(
        self, spark, folder, sales
    ):
        files_before = list_data_files(folder / "figures/order_range=30")
        reassigned_item_df = create_bronze_df(
            spark,
            ORDER_ITEMS,
            {"order_item_id": 21, "order_id": 10, "_extracted_at": utc_datetime(9)},
        )
        sales.apply_batch(create_bronze_df(spark, ORDERS), reassigned_item_df)
        assert self.figures(sales) == to_multiset((1, 3, 1), (3, 1, 1))
        assert (
            files_before
            and list_data_files(folder / "figures/order_range=30") == files_before
        )

    @pytest.mark.parametrize(
        "step", [(KeyedTable, "upsert"), (DailySales, "_recompute")]
    )
    def test_partially_applied_batch_can_be_retried(self, spark, sales, step):
        updated_order_df = create_bronze_df(
            spark,
            ORDERS,
            {
                "order_id": 10,
                "order_date": utc_datetime(5).date(),
                "_extracted_at": utc_datetime(9),
            },
        )
        orphan_item_df = create_bronze_df(
            spark,
            ORDER_ITEMS,
            {"order_item_id": 31, "order_id": 99, "_extracted_at": utc_datetime(9)},
        )
        with crashing(*step):
            sales.apply_batch(updated_order_df, orphan_item_df)
        sales.apply_batch(updated_order_df, orphan_item_df)
        assert self.figures(sales) == to_multiset((5, 2, 1), (2, 1, 1))

    def test_range_split_before_crash_is_not_double_counted(self, spark, folder):
        def create_batch(*ids: int):
            orders = [
                {"order_id": n, "order_date": utc_datetime(1).date()} for n in ids
            ]
            order_items = [{"order_item_id": n, "order_id": n} for n in ids]
            return create_bronze_df(spark, ORDERS, *orders), create_bronze_df(
                spark, ORDER_ITEMS, *order_items
            )

        sales = DailySales(folder, rows_per_range=2)
        sales.apply_batch(*create_batch(1, 2, 3))
        with crashing(DailySales, "_recompute"):
            sales.apply_batch(*create_batch(4, 5))
        sales.apply_batch(*create_batch(4, 5))
        assert self.figures(sales) == to_multiset((1, 5, 5))
