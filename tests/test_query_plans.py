"""Query plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import get_executed_plan, rows, session_settings
from tillhouse.jobs import audits, checks, extracts, reports
from tillhouse.jobs.inputs import LayerReader
from tillhouse.operators.components import shared_value_edges
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup_join, salted_lookup_join
from tillhouse.operators.keysets import KeySet
from tillhouse.shop import ORDER_ITEMS

# Simulate large tables: disable automatic broadcast joins and lower the skew thresholds to kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_dedup_and_aggregation_on_join_key(spark, how):
    skewed_df = spark.range(90_000, numPartitions=16).select(
        expr("if(id % 3 = 0, 0, id)").alias("k"), "id"
    )
    lookup_df = latest_per_key(
        spark.range(1000).select(col("id").alias("k"), F.hash("id").alias("v")),
        ["k"],
        ["v"],
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, lookup_df, "k", how).groupBy("k").agg(F.sum("id"))
    )


@pytest.mark.parametrize("work", ["lookup", "key set", "shared value"])
def test_hot_key_is_spread_across_partitions_without_aqe(spark, work):
    skewed_df = spark.range(30_000, numPartitions=4).select(
        expr("if(id % 3 = 0, 0, id div 3)").alias("k"), "id"
    )
    keys_df = spark.range(10_000).toDF("k")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = {
            "lookup": lambda: salted_lookup_join(skewed_df, keys_df, "k", ["id"]),
            "key set": lambda: KeySet("k", keys_df, broadcast_limit=100).filter(
                skewed_df, "id"
            ),
            "shared value": lambda: shared_value_edges(skewed_df, "id", "k"),
        }[work]()
        partition_sizes = rows(joined_df, spark_partition_id())
    assert partition_sizes.total() == (20_000 if work == "shared value" else 30_000)
    assert max(partition_sizes.values()) < 2500


def test_reports_avoid_unnecessary_shuffles(spark, small_data):
    assert (
        get_executed_plan(reports.sales_by_payment(spark, small_data)).count("Exchange")
        <= 7
    )
    assert (
        get_executed_plan(reports.monthly_category_sales(spark, small_data)).count(
            "Exchange"
        )
        <= 8
    )
    [expand_node] = re.findall(
        "Expand.*", get_executed_plan(reports.product_performance(spark, small_data))
    )
    assert "order_id" not in expand_node


def test_duplicate_keys_are_dropped_before_shuffle(spark, small_data):
    plan = get_executed_plan(LayerReader(spark, small_data).silver(ORDER_ITEMS))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
    assert "PushedFilters: [IsNotNull(order_item_id)]" in plan


def test_report_from_bronze_prunes_unused_columns(spark, small_data):
    plan = get_executed_plan(reports.monthly_category_sales(spark, small_data))
    assert not [
        column
        for column in ("_meta", "total_amount", "customer_id", "product_name")
        if column in plan
    ]


def test_source_constraints_use_few_scans_and_no_joins(spark, small_data):
    plan = get_executed_plan(checks.check_source_constraints(spark, small_data))
    assert plan.count("FileScan") <= 15
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        checks.check_sequential_values,
        checks.check_exclusive_ranges,
        checks.check_value_distribution,
        checks.check_equality,
        audits.sync_blind_spots,
        audits.reconcile_source_target,
        extracts.expand_rows,
        extracts.distance_summary,
        reports.dashboard_kpis,
        reports.product_performance,
        reports.top_products_by_category,
        reports.products_bought_together,
        reports.customer_cohorts,
        reports.price_history_sales,
        reports.product_category_fill,
    ],
)
def test_plan_avoids_single_partitions_cross_joins_forced_broadcasts_and_python_udfs(
    spark, small_data, job
):
    plan = get_executed_plan(job(spark, small_data))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python")
        if operator in plan
    ]
    # Only a bounded list of hot keys may be broadcast regardless of the session config.
    assert all(
        "TakeOrderedAndProject(limit=" in child_node
        for child_node in re.findall(r"- BroadcastExchange.*\n(.*)", plan)
    )
    # Only a global aggregate, where each task emits one row, may shuffle to a single partition.
    for exchange_input in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", exchange_input)
