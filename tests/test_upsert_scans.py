"""Tests that upserts scan each batch once and join only to find and rewrite matching stored rows."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    utc_datetime,
    to_multiset,
    crashing,
    list_data_files,
    create_df,
    create_bronze_df,
    rows,
)
from tillhouse.shop import ORDER_ITEMS, ORDERS
from tillhouse.storage.keyed import KeyedTable
from tillhouse.streaming.daily_sales import DailySales

VERSIONS_SCHEMA = "k bigint, version int"


def with_read_counter(df, accumulator):
    """Wrap `df` to count every row read. Like a streaming micro-batch, the result is opaque to the optimizer."""

    def count_read(row):
        accumulator.add(1)
        return row

    return df.sparkSession.createDataFrame(
        df.coalesce(1).rdd.map(count_read), df.schema
    )


def create_bronze_sale(spark, order_id: int):
    order_df = create_bronze_df(
        spark, ORDERS, {"order_id": order_id, "order_date": utc_datetime(1).date()}
    )
    return order_df, create_bronze_df(
        spark, ORDER_ITEMS, {"order_item_id": order_id, "order_id": order_id}
    )


def test_daily_sales_reads_each_batch_row_once(spark, folder):
    sales = DailySales(folder)
    read_counter = spark.sparkContext.accumulator(0)
    for order_id in (1, 2):
        sales.apply_batch(
            *[
                with_read_counter(df, read_counter)
                for df in create_bronze_sale(spark, order_id)
            ]
        )
    assert read_counter.value == 4
    assert rows(sales.read(), "line_count", "order_count") == to_multiset((2, 2))


def test_batch_is_unpersisted_on_failure(spark, folder):
    persisted_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with crashing(DailySales, "_record_links"):
        DailySales(folder).apply_batch(*create_bronze_sale(spark, 1))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdd_ids


def test_daily_sales_ignores_empty_batches_null_keys_and_duplicates(spark, folder):
    sales = DailySales(folder, rows_per_range=1)
    empty_batch = (
        create_bronze_df(spark, ORDERS),
        create_bronze_df(spark, ORDER_ITEMS),
    )
    orders = [
        {"order_id": key, "order_date": utc_datetime(1).date()} for key in (1, 1, None)
    ] + [{"order_id": 2}]
    keys = [(1, 1), (1, 1), (None, 1), (2, None), (3, 2)]
    order_items = [
        {"order_item_id": item_id, "order_id": order_id} for item_id, order_id in keys
    ]
    sales.apply_batch(*empty_batch)
    sales.apply_batch(
        create_bronze_df(spark, ORDERS, *orders),
        create_bronze_df(spark, ORDER_ITEMS, *order_items),
    )
    sales.apply_batch(*empty_batch)
    assert rows(sales.read()) == to_multiset((utc_datetime(1).date(), 1, 1, 0))


def test_upsert_detects_unchanged_rows_without_extra_join(spark, folder):
    table = KeyedTable(folder / "t", "k")
    batch_df = create_df(
        spark, VERSIONS_SCHEMA, (1, 1), (1, 1), (1, 0), (2, None), (None, 1)
    )
    table.upsert(batch_df, ["version"])
    files_before = list_data_files(table.path)
    with patch.object(
        type(batch_df), "join", autospec=True, side_effect=type(batch_df).join
    ) as join_spy:
        matched_ranges = table.upsert(batch_df, ["version"])
    assert [call.args[1].columns for call in join_spy.call_args_list] == [
        ["_key"],
        ["_key"],
    ]
    assert matched_ranges == table.ranges().bounds
    assert list_data_files(table.path) == files_before and rows(
        table.read()
    ) == to_multiset((1, 1), (2, None))


@pytest.mark.parametrize("rows_per_range", [10, 100])
def test_updating_all_rows_does_not_split_ranges(spark, folder, rows_per_range):
    table = KeyedTable(folder / "t", "k", rows_per_range=rows_per_range)
    keys_df = spark.range(5 * rows_per_range).toDF("k")
    first_ranges, second_ranges = (
        table.upsert(keys_df.withColumn("version", lit(version)), ["version"])
        for version in (1, 2)
    )
    assert (
        len(first_ranges) > 1 and first_ranges == second_ranges == table.ranges().bounds
    )
    assert rows(table.read(), "version") == to_multiset(*[2] * 5 * rows_per_range)
