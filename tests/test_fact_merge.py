from contextlib import nullcontext
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    utc_datetime,
    to_multiset,
    crashing,
    create_df,
    create_bronze_df,
    rows,
    collect_tuples,
)
from tillhouse.jobs import ingestion, layers
from tillhouse.models.silver import stage
from tillhouse.models.star import DerivedStar
from tillhouse.plans.fact_merge import merge_into_fact
from tillhouse.plans.layers import sync_entity
from tillhouse.shop import ORDER_ITEMS, ORDERS, PAYMENTS
from tillhouse.sources.folder import read_bronze
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.lakehouse import GOLD


def build_fact_sales(bronze):
    return DerivedStar(lambda entity: stage(bronze[entity.name], entity)).fact_sales


def split_by_ingestion_time(bronze, cutoff):
    """Split the bronze tables into rows ingested before the cutoff and rows ingested at or after it."""
    is_before_cutoff = col("_extracted_at") < cutoff
    return [
        {name: df.where(predicate) for name, df in bronze.items()}
        for predicate in (is_before_cutoff, ~is_before_cutoff)
    ]


@pytest.fixture
def fact(folder):
    return KeyedTable(folder / "fact", ORDER_ITEMS.key, rows_per_range=100)


def test_incremental_merge_matches_rebuild_and_returns_exact_changes(
    spark, odd_data, fact
):
    full_bronze = read_bronze(spark, odd_data, [ORDER_ITEMS, ORDERS, PAYMENTS])
    before_december, second_batch = split_by_ingestion_time(
        full_bronze, utc_datetime(1, month=12)
    )
    before_april, first_batch = split_by_ingestion_time(
        before_december, utc_datetime(1, month=4)
    )
    fact.replace(build_fact_sales(before_april))
    for bronze, batch in ((before_december, first_batch), (full_bronze, second_batch)):
        old_rows, new_rows = (
            {row[2]: row for row in collect_tuples(df)}
            for df in (fact.read(), build_fact_sales(bronze))
        )
        upserts = [
            (*row, "update" if key in old_rows else "insert")
            for key, row in new_rows.items()
            if old_rows.get(key) != row
        ]
        deletes = [
            (*row, "delete") for key, row in old_rows.items() if key not in new_rows
        ]
        assert rows(merge_into_fact(fact, bronze, batch)) == to_multiset(
            *upserts, *deletes
        )
        assert rows(fact.read()) == to_multiset(*new_rows.values())
        assert deletes
    assert merge_into_fact(fact, full_bronze, second_batch).isEmpty()


def test_reassigned_payment_updates_lines_of_both_orders(spark, fact):
    payment = {"payment_id": 1, "payment_method": "cash"}
    bronze = {
        "order_items": create_bronze_df(
            spark,
            ORDER_ITEMS,
            *[{"order_item_id": n, "order_id": n} for n in (1, 2, 3)]
        ),
        "orders": create_bronze_df(
            spark, ORDERS, *[{"order_id": n} for n in (1, 2, 3)]
        ),
        "payments": create_bronze_df(
            spark,
            PAYMENTS,
            *[
                payment | {"order_id": n, "_extracted_at": utc_datetime(n)}
                for n in (1, 2)
            ]
        ),
    }
    initial_bronze, batch = split_by_ingestion_time(bronze, utc_datetime(2))
    fact.replace(build_fact_sales(initial_bronze))
    changes_df = merge_into_fact(fact, bronze, batch)
    assert rows(changes_df, "order_id", "payment_method", "change_type") == to_multiset(
        (1, None, "update"), (2, "CASH", "update")
    )


def test_payment_reassigned_by_sync_is_removed_from_previous_order(
    spark, tmp_path, lakehouse
):
    job_args = spark, str(tmp_path), str(lakehouse.root)

    def sync_payment(order_id: int) -> None:
        payment = {
            "payment_id": 1,
            "order_id": order_id,
            "payment_status": "paid",
            "updated_at": utc_datetime(order_id),
        }
        sync_entity(
            lakehouse,
            PAYMENTS,
            create_df(spark, PAYMENTS.schema, payment),
            utc_datetime(order_id),
        )

    records = [{"order_item_id": n, "order_id": n} for n in (1, 2, 3, 4)]
    for entity in (ORDERS, ORDER_ITEMS):
        lakehouse.bronze(entity).replace(create_bronze_df(spark, entity, *records))
    sync_payment(1)
    layers.fact_sales(*job_args)
    for order_id, crash_context in (
        (2, nullcontext()),
        (3, crashing(KeyedTable, "apply")),
        (4, crashing(KeyedTable, "merge")),
    ):
        sync_payment(order_id)
        with crash_context:
            layers.fact_sales_merge(*job_args, since=utc_datetime(order_id))
        retry_changes_df = layers.fact_sales_merge(
            *job_args, since=utc_datetime(order_id)
        )
        assert retry_changes_df.count() == (2 if order_id == 3 else 0)
        assert rows(
            lakehouse.scan_table(GOLD, "fact_sales").where("payment_status = 'PAID'"),
            "order_id",
        ) == to_multiset(order_id)
    assert rows(lakehouse.scan_table(GOLD, "fact_sales")) == rows(
        layers.fact_sales(*job_args)
    )


def test_merge_after_sync_matches_rebuild(spark, medium_data, lakehouse):
    job_args = (spark, medium_data, str(lakehouse.root))
    before_sync = datetime.now(UTC)
    layers.fact_sales(*job_args)
    ingestion.bronze_incremental_sync(*job_args)
    assert not layers.fact_sales_merge(*job_args, since=before_sync).isEmpty()
    merged_rows = rows(lakehouse.scan_table(GOLD, "fact_sales"))
    assert merged_rows == rows(layers.fact_sales(*job_args))
