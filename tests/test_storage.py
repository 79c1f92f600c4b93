from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import (
    to_multiset,
    crashing,
    list_data_files,
    create_df,
    create_bigint_df,
    rows,
    session_settings,
)
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.lakehouse import BRONZE, GOLD
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_dir,
)
from tillhouse.storage.tables import Table, IncompleteWriteError

VERSIONS_SCHEMA = "k bigint, version int"


class TestTable:
    def test_replace_supports_self_referencing_query(self, spark, folder):
        table = Table(folder / "t")
        table.replace(create_bigint_df(spark, 1, 2))
        assert rows(
            table.replace(table.read().selectExpr("n * 2 as n"))
        ) == to_multiset(2, 4)

    def test_failed_write_preserves_existing_rows(self, spark, folder):
        table = Table(folder / "t")
        table.replace(create_bigint_df(spark, 0, 1))
        for write in (table.replace, table.append):
            with pytest.raises(PySparkException):
                write(table.read().selectExpr("1 div n as n"))
        assert rows(table.read()) == to_multiset(0, 1)

    def test_replaced_files_are_retained(self, spark, folder):
        table = Table(folder / "t")
        table.replace(create_bigint_df(spark, 1))
        files_before = list_data_files(table.path)
        table.replace(create_bigint_df(spark, 2))
        assert {
            file.rpartition("/")[2]
            for file in list_data_files(folder / "_work/t/retired")
        } == files_before

    def test_retention_deletes_only_old_generations_written_by_table(
        self, spark, folder
    ):
        table = Table(folder / "t", kept_generations=3)
        other_table = Table(folder / "u")
        create_bigint_df(spark, -1).write.parquet(str(table.path))
        other_table.replace(create_bigint_df(spark, 7))
        for version in range(10):
            table.replace(create_bigint_df(spark, version))
            if version == 2:
                (table.path / "_notes.txt").write_text("left here by someone else")
        with crashing(StoragePath, "move_to", on_call=2):
            table.replace(create_bigint_df(spark, 10))
        table.recover()
        retired_paths = [
            str(generation)
            for generation in Path(str(folder), "_work/t/retired").iterdir()
        ]
        assert rows(spark.read.parquet(*retired_paths)) == to_multiset(-1, 2, 7, 8, 9)
        assert (rows(table.read()), rows(other_table.read())) == (
            to_multiset(10),
            to_multiset(7),
        )

    def test_replace_partitions_preserves_other_partitions(self, spark, folder):
        table = Table(folder / "t", partition_by="p")
        table.replace(create_df(spark, "v string, p int", ("a", 1), ("b", 2), ("c", 3)))
        files_before = list_data_files(table.path / "p=1")
        table.replace_partitions(
            create_df(spark, "v string, p int", ("new", 2)), [2, 3]
        )
        assert rows(table.read()) == to_multiset(("a", 1), ("new", 2))
        assert list_data_files(table.path / "p=1") == files_before
        assert rows(table.read_partitions([2, 9])) == to_multiset(("new", 2))
        assert not rows(table.read_partitions([3]))
        with pytest.raises(ValueError, match="outside"):
            table.replace_partitions(
                create_df(spark, "v string, p int", ("stray", 1)), [2]
            )

    @pytest.mark.parametrize("rename", [2, 3, 4, 5, 6])
    def test_interrupted_swap_fails_reads_until_recovered(self, spark, folder, rename):
        table = Table(folder / "t", partition_by="p")
        table.replace(create_df(spark, "v string, p int", ("old", 1), ("old", 2)))
        with crashing(StoragePath, "move_to", on_call=rename):
            table.replace_partitions(
                create_df(spark, "v string, p int", ("new", 1), ("new", 2)), [1, 2]
            )
        with pytest.raises(IncompleteWriteError):
            table.read()
        table.recover()
        assert rows(table.read()) == to_multiset(("new", 1), ("new", 2))

    def test_schema_evolution_merges_columns_from_all_batches(self, spark, folder):
        table = Table(folder / "t", evolving=True)
        table.append(create_df(spark, "a int, b int", (1, 2)))
        table.append(create_df(spark, "c int, a int", (3, 4)))
        assert rows(table.read(), "a", "b", "c") == to_multiset(
            (1, 2, None), (4, None, 3)
        )


class TestKeyedTable:
    def test_upsert_rewrites_only_changed_ranges(self, spark, folder):
        table = KeyedTable(folder / "t", "k", rows_per_range=1)
        table.upsert(
            create_df(
                spark, VERSIONS_SCHEMA, (1, 1), (11, 1), (12, 5), (20, 1), (None, 1)
            ),
            ["version"],
        )
        files_before = list_data_files(table.path)
        table.upsert(
            create_df(spark, VERSIONS_SCHEMA, (1, 1), (11, 2), (12, 2), (25, 1)),
            ["version"],
        )
        assert rows(table.read()) == to_multiset(
            (1, 1), (11, 2), (12, 5), (20, 1), (25, 1)
        )
        assert {
            file.partition("/")[0]
            for file in files_before - list_data_files(table.path)
        } == {"key_range=11", "key_range=20"}
        assert table.ranges().bounds == [-(2**63), 11, 12, 20, 25]

    def test_first_upsert_deduplicates_unpartitioned_table(self, spark, folder):
        table = KeyedTable(folder / "t", "k")
        table.replace(create_df(spark, VERSIONS_SCHEMA, (1, 1), (1, 2), (None, 1)))
        table.upsert(create_df(spark, VERSIONS_SCHEMA, (50, 1)), ["version"])
        assert rows(table.read()) == to_multiset((1, 2), (50, 1))

    @pytest.mark.parametrize("key_type", ["bigint", "string"])
    def test_ranges_stay_balanced_with_skewed_key_distribution(
        self, spark, folder, key_type
    ):
        keys = [-(2**63), *[i**4 for i in range(2000)], 2**63 - 1]
        table = KeyedTable(folder / "t", "k", rows_per_range=200)
        for batch_keys in (keys[:700], keys[600:]):
            batch_df = create_df(
                spark, VERSIONS_SCHEMA, *[(key, 1) for key in batch_keys]
            )
            table.upsert(batch_df.withColumn("k", col("k").cast(key_type)), ["version"])
        range_sizes = rows(spark.read.parquet(str(table.path)), "key_range")
        assert range_sizes.total() == len(rows(table.read())) == len(keys)
        assert 5 <= len(range_sizes) <= 20 and max(range_sizes.values()) <= 400

    def test_supports_empty_initial_load_and_writes_after_deleting_all_rows(
        self, spark, folder
    ):
        table = KeyedTable(folder / "t", "k", rows_per_range=1)
        empty_df = create_df(spark, VERSIONS_SCHEMA)
        table.upsert(empty_df, ["version"])
        table.upsert(create_df(spark, VERSIONS_SCHEMA, (1, 1), (11, 1)), ["version"])
        table.apply(empty_df, replacing=create_bigint_df(spark, 1, 11, column="k"))
        assert not rows(table.read())
        table.upsert(create_df(spark, VERSIONS_SCHEMA, (12, 1)), ["version"])
        table.append(create_df(spark, VERSIONS_SCHEMA, (13, 1)))
        assert rows(table.read()) == to_multiset((12, 1), (13, 1))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_SETTING: str(tmp_path),
    }
    with session_settings(spark, settings):
        materialized_df = materialize(create_bigint_df(spark, 1))
    assert rows(materialized_df) == to_multiset(1)
    assert list_data_files(tmp_path)


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(session, "step")


def test_published_tables_can_be_queried_by_name(spark, lakehouse):
    lakehouse.materialize_table(create_bigint_df(spark, 1), GOLD, "facts")
    lakehouse.publish(GOLD, schema="published")
    lakehouse.materialize_table(create_bigint_df(spark, 2), GOLD, "facts")
    assert rows(spark.sql("select * from published.facts")) == to_multiset(2)


def test_published_bronze_merges_schemas_across_files(spark, lakehouse):
    lakehouse.table(BRONZE, "drifting").append(create_bigint_df(spark, 1, column="old"))
    lakehouse.table(BRONZE, "drifting").append(create_bigint_df(spark, 2, column="new"))
    lakehouse.publish(BRONZE, schema="published")
    assert rows(spark.table("published.drifting"), "old", "new") == to_multiset(
        (1, None), (None, 2)
    )
