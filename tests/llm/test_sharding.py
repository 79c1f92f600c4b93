from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    write_tables,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows, session_settings, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def moves(spark, old_weights, new_weights) -> Counter:
    return rows(
        spark.range(20_000),
        rendezvous_shard("id", old_weights),
        rendezvous_shard("id", new_weights),
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = rows(spark.range(40_000), rendezvous_shard("id", [1, 0, 3, 4]))
    assert [counts[shard,] / 40_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 3 / 8, 4 / 8], abs=0.01
    )


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(spark):
    reassigned_counts = {
        pair: count
        for pair, count in moves(spark, [1] * 9, [1] * 10).items()
        if pair[0] != pair[1]
    }
    assert {new_shard for _, new_shard in reassigned_counts} == {9}
    assert sum(reassigned_counts.values()) == pytest.approx(2000, rel=0.1)


def test_draining_shard_reassigns_only_its_rows(spark):
    assert {
        old_shard
        for old_shard, new_shard in moves(spark, [1, 2, 1], [1, 0, 1])
        if old_shard != new_shard
    } == {1}


def test_slots_are_independent_of_partitioning(spark):
    expected = rows(assign_shards(spark.range(3000), "id", [1, 5]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        repartitioned_df = assign_shards(spark.range(3000).repartition(7), "id", [1, 5])
        assert rows(repartitioned_df) == expected
        assert_contiguous_slots(repartitioned_df)


def test_handles_null_and_duplicate_keys_and_conflicting_columns(spark, fragmented):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "a"), (None, "a"), *[(1, str(n % 50)) for n in range(300)]]
        )
    )
    sharded_df = assign_shards(docs, "doc_id", [1] * 5, spread_by=["text"])
    assert_contiguous_slots(sharded_df)
    assert len(rows(sharded_df, "doc_id", "shard")) == 2
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs.drop("shard", "slot"))
    assert not rows(assign_shards(docs.limit(0), "doc_id", [1]))


def test_written_shards_are_in_slot_order(spark, fragmented, tmp_path):
    write_shards(
        assign_shards(spark.range(500), "id", [1, 1]), str(tmp_path / "shards")
    )
    files_by_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    slots_by_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 500
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_query_computes_sizes_shards_and_slots(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, *map(str, range(500))]
    sharded_df = queries.rendezvous_shards(
        spark, write_tables(tmp_path, documents=create_documents_df(spark, texts))
    )
    assert collect_by_id(sharded_df, "size") == {
        doc_id: len((text or "").encode()) + 16 for doc_id, text in enumerate(texts)
    }
    assert {shard for (shard,) in rows(sharded_df, "shard")} == set(range(40))
    assert set(rows(sharded_df.where("grown_shard != shard"), "grown_shard")) == {(40,)}
    assert_contiguous_slots(sharded_df)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), weights)
