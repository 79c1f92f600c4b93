"""Check that the nightly run avoids redundant table scans."""

import random
import re
from unittest.mock import patch

import pytest

from tests.support import (
    utc_datetime,
    to_multiset,
    create_df,
    create_bronze_df,
    rows,
    session_settings,
)
from tillhouse.models.silver import model_name
from tillhouse.plans.layers import write_layer
from tillhouse.plans.medallion import MedallionRun
from tillhouse.quality.layer_tests import ColumnTests, silver_checks
from tillhouse.quality.suite import run_checks
from tillhouse.shop import ENTITIES, ORDERS
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.lakehouse import BRONZE, SILVER


def shop(spark, generate_ids):
    """Create the five shop tables, calling `generate_ids` once to populate each primary or foreign key column."""
    tables = {}
    for entity in ENTITIES:
        key_columns = [entity.key, *entity.parents]
        records = [
            dict(zip(key_columns, row, strict=True))
            for row in zip(*[generate_ids() for _ in key_columns], strict=True)
        ]
        tables[entity.name] = create_df(spark, entity.schema, *records)
    return tables


def with_silver_names(tables):
    return {model_name(name): df for name, df in tables.items()}


def test_order_item_key_checks_share_scans(spark, lakehouse):
    silver_tables = write_layer(
        lakehouse, SILVER, with_silver_names(shop(spark, lambda: range(200)))
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        plan = (
            run_checks(silver_checks(silver_tables, stack_keys=True))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    # One scan for the null checks, one for the key prefilter, and one for the candidate keys it flags.
    assert len(re.findall("FileScan.*/stg_order_items", plan)) == 3


@pytest.mark.parametrize("size", [0, 150])
def test_stacked_key_checks_match_unstacked_on_nulls_duplicates_and_orphans(
    spark, size
):
    rng = random.Random(1)
    values = [None] * 9 + [-(2**63), 2**63 - 1, *range(-100, 200)]
    silver_tables = with_silver_names(shop(spark, lambda: rng.choices(values, k=size)))
    expected = rows(run_checks(silver_checks(silver_tables)))
    assert (
        expected.total() == 23
        and rows(run_checks(silver_checks(silver_tables, stack_keys=True))) == expected
    )


def test_stacked_keys_are_checked_independently(spark):
    tables = {
        "left": create_df(spark, "id int, code string", (1, "a"), (2, "a")),
        "right": create_df(spark, "id bigint", (2,), (3,)),
        "child": create_df(spark, "id bigint", (1,), (3,), (3,), (None,)),
    }
    checks = ColumnTests(tables, cleaned=True, stack_keys=True)
    checks.unique("left", "id", parent_of=["child"])
    checks.unique("left", "code")
    checks.unique("right", "id")
    failures = {result.name: result.failures for result in run_checks(checks).collect()}
    assert failures == {
        "left.id.unique": 0,
        "child.id.relationships": 2,
        "left.code.unique": 1,
        "right.id.unique": 0,
    }


def test_model_row_counts_need_no_separate_count_action(spark, lakehouse):
    source = shop(spark, lambda: [1, 2, 2, None])
    with patch.object(
        type(source["orders"]),
        "count",
        side_effect=AssertionError("a table was counted apart"),
    ):
        outcomes = MedallionRun(
            lakehouse, source, full_refresh=True, retries=0
        ).execute()
    assert [outcome.row_count for outcome in outcomes if outcome.stage == SILVER] == [
        2
    ] * 5


def test_initial_sync_deduplicates_bronze_without_key_lookup_or_recount(
    spark, lakehouse
):
    def make_orders(*versions):
        return [
            {"order_id": key, "status": status, "updated_at": day and utc_datetime(day)}
            for key, status, day in versions
        ]

    existing_orders = make_orders(
        (1, "old", None),
        (1, "newer", 1),
        (1, "newer", 1),
        (2, "open", 2),
        (None, "keyless", 2),
    )
    lakehouse.bronze(ORDERS).replace(create_bronze_df(spark, ORDERS, *existing_orders))
    source = shop(spark, list) | {
        "orders": create_df(
            spark, ORDERS.schema, *make_orders((2, "done", 3), (3, None, 3))
        )
    }
    with (
        patch.object(
            KeyedTable, "read_keys", side_effect=AssertionError("bronze was searched")
        ),
        patch.object(
            KeyedTable,
            "_rows_by_range",
            side_effect=AssertionError("bronze was counted again"),
        ),
    ):
        outcomes = MedallionRun(lakehouse, source, retries=0).execute()
    sync_counts = {
        outcome.name: (outcome.rows_extracted, outcome.row_count)
        for outcome in outcomes
        if outcome.stage == BRONZE
    }
    assert sync_counts == dict.fromkeys(source, (0, 0)) | {"orders": (2, 3)}
    assert rows(lakehouse.bronze(ORDERS).read(), "order_id", "status") == to_multiset(
        (1, "newer"), (2, "done"), (3, None)
    )
