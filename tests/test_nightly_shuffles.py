"""Check that each step of the nightly run shuffles only the required rows and columns."""

import re

import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    create_bronze_df,
    create_bigint_df,
    rows,
    session_settings,
)
from tillhouse.models import gold
from tillhouse.models.star import StoredStar
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.keysets import KeySet
from tillhouse.plans.layers import build_gold_models, silver_models, write_layer
from tillhouse.quality.reconcile import reconcile_source_target
from tillhouse.shop import ENTITIES, ORDER_ITEMS
from tillhouse.storage.lakehouse import BRONZE, GOLD


@pytest.fixture
def shop(spark):
    """Create each shop table with IDs 1 and 2, and foreign keys referencing the same IDs in its parent tables."""
    return {
        entity.name: create_df(
            spark,
            entity.schema,
            *[dict.fromkeys([entity.key, *entity.parents], n) for n in (1, 2)]
        )
        for entity in ENTITIES
    }


def count_shuffled_rows(plan, column: str) -> int:
    """Count the rows written by shuffles that include `column`. The plan must have run with AQE disabled."""
    shuffles_column = plan.nodeName() == "Exchange" and column in list(
        plan.schema().fieldNames()
    )
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(n), column)
        for n in range(plan.children().size())
    )


def test_silver_shuffles_only_key_ranges_with_duplicates(spark, lakehouse):
    line_items = [
        {"order_item_id": n, "quantity": 1, "_raw_id": "a"} for n in range(2000)
    ]
    duplicate_item = {"order_item_id": 700, "quantity": 2, "_raw_id": "b"}
    bronze_df = lakehouse.materialize_table(
        create_bronze_df(spark, ORDER_ITEMS, *line_items, duplicate_item),
        BRONZE,
        ORDER_ITEMS.name,
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        silver_df = silver_models(
            lambda entity: (
                bronze_df if entity is ORDER_ITEMS else create_bronze_df(spark, entity)
            )
        )["stg_order_items"]
        actual = [(row.order_item_id, row.quantity) for row in silver_df.collect()]
    assert sorted(actual) == [(n, 2 if n == 700 else 1) for n in range(2000)]
    assert (
        0
        < count_shuffled_rows(
            silver_df._jdf.queryExecution().executedPlan(), "quantity"
        )
        <= 65
    )


@pytest.mark.parametrize("keys", [["k"], ["k", "g"]])
@pytest.mark.parametrize("data_type", ["int", "string", "double"])
def test_sparse_duplicate_hint_does_not_change_results(spark, data_type, keys):
    key_expr = expr(
        "case when id % 50 = 0 then null when id < 90 then id div 3 else -id end"
    ).cast(data_type)
    df = spark.range(600).select("id", key_expr.alias("k"), (col("id") % 2).alias("g"))
    assert rows(latest_per_key(df, keys, ["id"], few_repeats=True)) == rows(
        latest_per_key(df, keys, ["id"])
    )


def test_fact_sales_does_not_shuffle_surrogate_keys(spark, shop):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        fact_df = gold.fact_sales(shop["order_items"], shop["orders"], shop["payments"])
        assert len(fact_df.collect()) == 2
    plan = fact_df._jdf.queryExecution().executedPlan()
    assert count_shuffled_rows(plan, "order_id") > 0
    assert count_shuffled_rows(plan, "customer_key") == 0


def test_reconciliation_does_not_shuffle_by_customer_key(lakehouse, shop):
    write_layer(lakehouse, GOLD, build_gold_models(lambda entity: shop[entity.name]))
    measures_df = reconcile_source_target(shop, StoredStar(lakehouse))
    assert rows(measures_df, "ok") == to_multiset(*[True] * 7)
    assert not re.search("Exchange.*customer_key", get_executed_plan(measures_df))


@pytest.mark.parametrize("broadcast_limit", [3, 1000])
def test_key_set_excludes_only_matching_keys(spark, broadcast_limit):
    excluded_keys = range(-5, 300, 7)
    values = [None, None, 1, 2, *range(-600, 900)]
    key_set = KeySet(
        "n",
        create_bigint_df(spark, None, *excluded_keys),
        broadcast_limit=broadcast_limit,
    )
    assert rows(key_set.exclude(create_bigint_df(spark, *values))) == to_multiset(
        *[value for value in values if value not in excluded_keys]
    )
