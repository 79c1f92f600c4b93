"""Parquet tables with staged writes and rename-based commits.

Spark's overwrite mode clears a directory before writing, so a failed job destroys the table and no job can
read the table it overwrites. Here, new data is first staged in `_work/<table>/`. One rename commits the write,
and further renames move the data into place; if those are interrupted, the next writer completes them.
Replaced data moves to `_work/<table>/retired/`; see `retention` for expiry. Concurrent writers are not supported.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.literals import literal_table
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.retention import PROCESS_FILE_NAME_OPTIONS, record_generation

Partitions = Sequence[int | date]

# Compresses IDs and hashed keys to half the size the default codec produces, at about the same speed.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# A task writes one file per partition it has rows for. Above this threshold, a shuffle is worth the cost.
MAX_FILES_PER_TASK = 32

RETAINED_GENERATIONS = 2

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class IncompleteWriteError(RuntimeError):
    """Raised when a table is read while a write is only partially applied."""


class Table:
    """A directory of Parquet files, optionally partitioned by one integer or date column.

    With an explicit `schema`, a table that was never written reads as empty. An `evolving` table merges the
    schemas of all its files, so batches may add or omit columns. Writers should pass the target `partitions`
    when known, which avoids a shuffle if there are only a few. Of the data this process wrote and later
    replaced, the latest `kept_generations` generations are retained.
    """

    def __init__(
        self,
        path: StoragePath,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        evolving: bool = False,
        kept_generations: int = RETAINED_GENERATIONS,
    ):
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.evolving = evolving
        self.kept_generations = kept_generations
        self._work = path.parent / "_work" / path.name
        self._pending = self._work / "pending"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.path.holds("[!_.]*") or bool(self._pending.children())

    def read(self) -> DataFrame:
        """Read all rows. The result is valid until the next write to the table."""
        if self.schema is not None and not self.exists():
            return literal_table(self.path.spark, [], self.schema)
        return self._scan([self.path])

    def partitions(self) -> list[str]:
        """Return the non-null partition values as they appear in the directory names."""
        prefix = self._folder_name("")
        values = [
            entry.name.removeprefix(prefix)
            for entry in self.path.children()
            if entry.name.startswith(prefix)
        ]
        return [value for value in values if value != _NULL_PARTITION]

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        dir_names = set(map(self._folder_name, partitions))
        partition_dirs = [
            entry for entry in self.path.children() if entry.name in dir_names
        ]
        return self._scan(partition_dirs) if partition_dirs else self.read().limit(0)

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        staging_dir = self._stage(df, partitions)
        if not staging_dir.children():
            self._keep_schema(df, staging_dir / self._folder_name(_NULL_PARTITION))
        self._publish(staging_dir, "table")
        return self.path.spark.read.schema(df.schema).parquet(str(self.path))

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, copied: DataFrame | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions untouched.

        `copied` adds rows read directly from those partitions, which therefore need no shuffle.
        """
        if not partitions:
            return
        staging_dir = self._stage(df, partitions, copied)
        expected = set(map(self._folder_name, partitions))
        written = {entry.name for entry in staging_dir.children()}
        if written - expected:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(written - expected)}"
            )
        for empty_partition in expected - written:
            self._keep_schema(df, staging_dir / empty_partition)
        self._publish(staging_dir, "partitions")

    def append(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Append all rows of `df`, or none if the job fails."""
        if self.exists():
            self._publish(self._stage(df, partitions), "files")
        else:
            self.replace(df, partitions)

    def recover(self) -> None:
        """Complete any committed write whose data has not been fully moved into place.

        Every write calls this first. A job that reads the table before writing must call it before the read.
        """
        for pending_dir in self._pending.children():
            retired_dir = (
                self._work
                / "retired"
                / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
            )
            if pending_dir.name == "table":
                _swap(pending_dir, self.path, retired_dir)
            else:
                self._swap_entries(pending_dir, retired_dir)
            if retired_dir.children():
                record_generation(retired_dir, self.kept_generations)

    def _swap_entries(self, pending_dir: StoragePath, retired_dir: StoragePath) -> None:
        for entry in pending_dir.children():
            if pending_dir.name == "files" and "=" in entry.name:
                for file in entry.children():
                    file.move_to(self.path / entry.name / file.name)
            else:
                _swap(entry, self.path / entry.name, retired_dir / entry.name)
        pending_dir.move_to(retired_dir / "_markers")

    def _folder_name(self, partition: object) -> str:
        return f"{self.partition_by}={partition}"

    def _scan(self, paths: Sequence[StoragePath]) -> DataFrame:
        if self._pending.children():
            raise IncompleteWriteError(
                f"{self.path} is being written, or its writer must be run again"
            )
        reader = self.path.spark.read.options(
            basePath=str(self.path), mergeSchema=self.evolving
        )
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(
            *map(str, paths)
        )

    def _stage(
        self,
        df: DataFrame,
        partitions: Partitions | None,
        copied: DataFrame | None = None,
    ) -> StoragePath:
        self.recover()
        if self.partition_by and (
            partitions is None or len(partitions) > MAX_FILES_PER_TASK
        ):
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", self.partition_by)
        if copied is not None:
            df = copied.unionByName(df, allowMissingColumns=True)
        path = self._work / "staged" / uuid4().hex
        df.write.options(**PARQUET_OPTIONS, **PROCESS_FILE_NAME_OPTIONS).parquet(
            str(path), partitionBy=self.partition_by
        )
        return path

    def _keep_schema(self, df: DataFrame, partition_dir: StoragePath) -> None:
        """Write an empty Parquet file to preserve the schema, since Spark writes nothing for an empty partition."""
        df.limit(0).drop(self.partition_by).write.options(
            **PROCESS_FILE_NAME_OPTIONS
        ).parquet(str(partition_dir))

    def _publish(self, staging_dir: StoragePath, commit_scope: str) -> None:
        staging_dir.move_to(self._pending / commit_scope)
        self.recover()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers within the block, so each task keeps one file open per partition.

    Otherwise, each task first sorts all its uncompressed rows by partition. A user-configured limit is preserved.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, MAX_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def _swap(source: StoragePath, target: StoragePath, retired_path: StoragePath) -> None:
    if target.exists():
        target.move_to(retired_path)
    source.move_to(target)
