import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import current_timestamp, lit

from tests.support import (
    utc_datetime,
    to_multiset,
    crashing,
    list_data_files,
    create_df,
    create_bronze_df,
    rows,
    collect_tuples,
)
from tillhouse.jobs import ingestion
from tillhouse.shop import ORDER_ITEMS, ORDERS, PAYMENTS
from tillhouse.sources.bronze import bronze_schema
from tillhouse.sources.folder import read_table
from tillhouse.sources.sync import sync_by_id, sync_by_timestamp, sync_full_refresh
from tillhouse.storage.lakehouse import BRONZE
from tillhouse.storage.paths import StoragePath


def create_orders_df(spark, *versions):
    return create_df(
        spark,
        ORDERS.schema,
        *[
            {"order_id": order_id, "status": status, "updated_at": utc_datetime(day)}
            for order_id, status, day in versions
        ]
    )


def create_order_items_df(spark, *ids):
    return create_df(
        spark, ORDER_ITEMS.schema, *[(item_id, 1, 1, 1, Decimal(1)) for item_id in ids]
    )


def test_bronze_ingestion_preserves_values_and_is_idempotent(
    spark, any_data, lakehouse
):
    first_run_rows = rows(ingestion.land_bronze(spark, any_data, str(lakehouse.root)))
    bronze_df = ingestion.land_bronze(spark, any_data, str(lakehouse.root))
    assert rows(bronze_df) == first_run_rows
    assert bronze_df.schema.simpleString() == bronze_schema(PAYMENTS).simpleString()
    assert rows(bronze_df, *PAYMENTS.columns) == rows(
        read_table(spark, any_data, "src_payments")
    )
    assert len(rows(bronze_df, "_raw_id")) == first_run_rows.total()
    assert all(
        isinstance(json.loads(meta), dict) for (meta,) in rows(bronze_df, "_meta")
    )


def test_cursor_sync_applies_upserts_but_not_deletes(spark, lakehouse):
    bronze = lakehouse.bronze(ORDERS)
    sync_by_timestamp(
        create_orders_df(
            spark, (1, "deleted later", 1), (2, "open", 1), (3, "at cursor", 2)
        ),
        bronze,
        utc_datetime(3),
    )
    source_df = create_orders_df(
        spark,
        (2, "done", 4),
        (3, "edited at cursor", 2),
        (4, "new", 4),
        (5, "back-dated", 1),
    )
    sync_result = sync_by_timestamp(source_df, bronze, utc_datetime(5))
    assert (sync_result.before.cursor, rows(sync_result.extracted, "order_id")) == (
        utc_datetime(2),
        to_multiset(2, 3, 4),
    )
    assert rows(sync_result.known_keys) == to_multiset(2, 3)
    assert rows(bronze.read(), "status") == to_multiset(
        "deleted later", "done", "edited at cursor", "new"
    )

    assert sync_full_refresh(source_df, bronze, utc_datetime(6)) == 2
    assert rows(bronze.read(), "order_id", "_generation_id") == to_multiset(
        (2, 2), (3, 2), (4, 2), (5, 2)
    )


def test_extracted_row_overwrites_stored_row_with_later_extracted_at(spark, lakehouse):
    bronze = lakehouse.bronze(ORDERS)
    bronze.replace(
        create_bronze_df(
            spark,
            ORDERS,
            {
                "order_id": 1,
                "updated_at": utc_datetime(1),
                "_extracted_at": utc_datetime(30),
            },
        )
    )
    sync_by_timestamp(
        create_orders_df(spark, (1, "from source", 1)), bronze, utc_datetime(2)
    )
    assert rows(bronze.read(), "status") == to_multiset("from source")


def test_sync_by_id_is_idempotent_and_preserves_existing_rows(spark, lakehouse):
    bronze = lakehouse.bronze(ORDER_ITEMS)
    bronze.replace(
        create_bronze_df(
            spark,
            ORDER_ITEMS,
            {"order_item_id": 2},
            {"order_item_id": 2},
            {"order_item_id": None},
        )
    )
    assert rows(
        sync_by_id(
            create_order_items_df(spark, 1, 2, 3), bronze, utc_datetime(2)
        ).extracted,
        "order_item_id",
    ) == to_multiset(3)
    assert sync_by_id(
        create_order_items_df(spark, 1, 2, 3), bronze, utc_datetime(3)
    ).extracted.isEmpty()
    assert rows(bronze.read(), "order_item_id") == to_multiset(2, 2, None, 3)


def test_sync_by_id_loads_all_rows_when_bronze_has_only_null_ids(
    spark, odd_data, lakehouse
):
    lakehouse.bronze(ORDER_ITEMS).replace(
        create_bronze_df(spark, ORDER_ITEMS, {"order_item_id": None})
    )
    appended_df = ingestion.sync_by_id(spark, odd_data, str(lakehouse.root))
    assert rows(appended_df, *ORDER_ITEMS.columns) == rows(
        read_table(spark, odd_data, "src_order_items")
    )


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_sync_retry_after_failed_append_does_not_lose_or_duplicate_rows(
    spark, lakehouse, rename
):
    bronze = lakehouse.bronze(ORDER_ITEMS)
    source_df = create_order_items_df(spark, *range(9)).repartition(4)
    sync_by_id(create_order_items_df(spark, 0), bronze, utc_datetime(1))
    with crashing(StoragePath, "move_to", on_call=rename):
        sync_by_id(source_df, bronze, utc_datetime(2))
    sync_by_id(source_df, bronze, utc_datetime(3))
    assert rows(bronze.read(), "order_item_id") == to_multiset(*range(9))


def test_repeated_incremental_sync_inserts_no_rows_and_rewrites_no_files(
    spark, odd_data, lakehouse
):
    first_run_df = ingestion.bronze_incremental_sync(
        spark, odd_data, str(lakehouse.root)
    )
    files_before = list_data_files(lakehouse.root / BRONZE)
    second_run_df = ingestion.bronze_incremental_sync(
        spark, odd_data, str(lakehouse.root)
    )
    assert list_data_files(lakehouse.root / BRONZE) == files_before
    expected = [
        (name, row_count, 0, row_count)
        for name, row_count in collect_tuples(
            first_run_df.select("table_name", "rows_after")
        )
    ]
    assert rows(
        second_run_df, "table_name", "rows_before", "keys_inserted", "rows_after"
    ) == to_multiset(*expected)


def test_single_order_update_rewrites_few_files(spark, large_data, lakehouse, tmp_path):
    rows_before = rows(
        ingestion.sync_by_timestamp(spark, large_data, str(lakehouse.root)),
        "order_id",
        "status",
    )
    files_before = list_data_files(lakehouse.bronze(ORDERS).path)
    first_order_df = (
        read_table(spark, large_data, "src_orders").orderBy("order_id").limit(1)
    )
    updated_order_df = first_order_df.withColumns(
        {"status": lit("lost"), "updated_at": current_timestamp()}
    )
    updated_order_df.write.parquet(str(tmp_path / "src_orders.parquet"))
    rows_after = rows(
        ingestion.sync_by_timestamp(spark, str(tmp_path), str(lakehouse.root)),
        "order_id",
        "status",
    )
    assert (
        rows_after - rows_before == rows(updated_order_df, "order_id", "status")
        and rows_after.total() == rows_before.total()
    )
    assert (
        0
        < len(files_before - list_data_files(lakehouse.bronze(ORDERS).path))
        <= len(files_before) / 4
    )
