"""Tests that prefiltering for key violations avoids shuffling valid keys without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, create_df, rows
from tillhouse.models.silver import model_name
from tillhouse.operators.sieve import KeyViolationFilter
from tillhouse.quality.layer_tests import ColumnTests, silver_checks
from tillhouse.quality.suite import collect_failing_rows
from tillhouse.shop import ENTITIES


def generate_edge_case_keys(seed: int) -> list[int | None]:
    rng = random.Random(seed)
    boundary_keys = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    sparse_keys = [rng.getrandbits(62) for _ in range(20)]
    return [
        *rng.choices(boundary_keys, k=12),
        *rng.sample(range(-900, 900), 1200),
        *sparse_keys,
        *sparse_keys[:3],
    ]


def create_keys_df(spark, keys, data_type="bigint"):
    return create_df(spark, "n int, k bigint", *enumerate(keys)).withColumn(
        "k", col("k").cast(data_type)
    )


@pytest.mark.parametrize("slots", [1, 7, 100_000])
def test_flags_all_duplicate_and_orphan_keys_for_any_slot_count(spark, slots):
    parent_keys = generate_edge_case_keys(1)
    child_keys = generate_edge_case_keys(2)
    parent_df = create_keys_df(spark, parent_keys)
    child_df = create_keys_df(spark, child_keys)
    key_filter = KeyViolationFilter("k", parent_df, [child_df], slots)
    combined_df = parent_df.union(child_df)
    flagged = rows(key_filter.suspects(combined_df), "k")
    cleared = rows(key_filter.cleared(combined_df), "k")
    invalid_keys = {
        key for key, count in Counter(parent_keys).items() if count > 1
    } | set(child_keys) - set(parent_keys)
    assert flagged + cleared == to_multiset(*parent_keys, *child_keys)
    assert not flagged.keys() & cleared.keys()
    assert invalid_keys - {None} <= {key for (key,) in flagged}


@pytest.mark.parametrize("children", [[], ["child"]])
@pytest.mark.parametrize("data_type", ["bigint", "string", "double"])
def test_key_check_results_match_with_and_without_prefilter(spark, data_type, children):
    tables = {
        name: create_keys_df(spark, generate_edge_case_keys(seed), data_type)
        for seed, name in enumerate(("parent", "child"))
    }
    unfiltered = ColumnTests(tables)
    prefiltered = ColumnTests(tables, cleaned=True)
    for tests in (unfiltered, prefiltered):
        tests.unique("parent", "k", parent_of=children)
    expected = rows(collect_failing_rows(unfiltered))
    assert expected and rows(collect_failing_rows(prefiltered)) == expected


def test_silver_key_checks_exclude_valid_keys_from_counts(spark):
    silver = {}
    for entity in ENTITIES:
        ids = [*range(500), *([777] if entity.name == "payments" else [])]
        records = [
            dict.fromkeys([entity.key, *entity.parents], record_id) for record_id in ids
        ]
        silver[model_name(entity.name)] = create_df(spark, entity.schema, *records)
    key_counts = {check.name: check.table for check in silver_checks(silver)}
    assert rows(key_counts["stg_order_items.order_item_id.unique"]) == to_multiset()
    assert rows(key_counts["stg_payments.order_id.relationships"]) == to_multiset(
        (777, 0, 0, 1)
    )
