"""Tables with one row per key, where an upsert rewrites only the key ranges that changed."""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from tillhouse.functions.columns import exact_column
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.keysets import MAX_BROADCAST_KEYS
from tillhouse.operators.unions import union_all
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import RETAINED_GENERATIONS, Table

KEY_RANGE = "key_range"
UNCHANGED = "_unchanged"
ROWS_PER_RANGE = 4_000_000

# A table with n ranges targets n times this many rows per range, capped at `rows_per_range`.
_RANGE_GROWTH = 1024
_SAMPLES_PER_RANGE = 16


class KeyRanges:
    """Contiguous ranges covering all 64-bit integers, each identified by its inclusive lower bound."""

    def __init__(self, bounds: Iterable[int] = ()):
        self.bounds = sorted({-(2**63), *bounds})
        self._array = from_json(lit(json.dumps(self.bounds)), "array<bigint>")

    def holding(self, value: Column) -> Column:
        """Return the range containing `value`. Nulls map to the first range."""
        return get(self._array, self._index(value))

    def between(self, low: Column, high: Column) -> Column:
        """Return an array of the ranges that overlap the inclusive interval from `low` to `high`."""
        return F.slice(
            self._array, self._index(low) + 1, self._index(high) - self._index(low) + 1
        )

    def added_to(self, previous: KeyRanges) -> set[int]:
        """Return the new ranges created by splitting the `previous` ones."""
        return set(self.bounds).difference(previous.bounds)

    def _index(self, value: Column) -> Column:
        def binary_search_step(index: Column, step: Column) -> Column:
            return when(
                get(self._array, index + step) <= value, index + step
            ).otherwise(index)

        steps = [1 << bit for bit in reversed(range(len(self.bounds).bit_length()))]
        return (
            aggregate(lit(steps), lit(0), binary_search_step)
            if len(self.bounds) > 1
            else lit(0)
        )


class KeyedTable:
    """A Parquet table range-partitioned by its key, or by the key's hash for non-integer keys.

    IDs increase over time and changes cluster around recent IDs, so a batch touches few ranges. Ranges are sized
    to about `rows_per_range` rows, or fewer in a small table, and an oversized range is split the next time it
    is rewritten. Range bounds are encoded in the partition directory names, so the layout is stored with the data.

    An unpartitioned table, as written by a full load or another loader, may contain duplicate keys. The first
    merge into it rewrites the entire table.
    """

    def __init__(
        self,
        path: StoragePath,
        key: str,
        schema: StructType | str | None = None,
        rows_per_range: int = ROWS_PER_RANGE,
        kept_generations: int = RETAINED_GENERATIONS,
    ):
        self.path = path
        self.key = key
        self.rows_per_range = rows_per_range
        self._flat = Table(
            path, schema, evolving=True, kept_generations=kept_generations
        )
        self._ranged = Table(
            path, schema, KEY_RANGE, evolving=True, kept_generations=kept_generations
        )

    def exists(self) -> bool:
        return self._flat.exists()

    def is_partitioned(self) -> bool:
        """Return whether the table is range-partitioned, as it is after any merge since the last full load."""
        return self.path.holds(f"{KEY_RANGE}=*")

    def recover(self) -> None:
        """Complete an interrupted write; see `Table.recover`."""
        self._flat.recover()

    def opened(self) -> KeyedTable:
        """Recover the table and return it with its current schema pinned, so later reads skip schema inference."""
        self.recover()
        schema = self.read().schema if self.exists() else self._flat.schema
        return KeyedTable(
            self.path,
            self.key,
            schema,
            self.rows_per_range,
            self._flat.kept_generations,
        )

    def read(self) -> DataFrame:
        """Read all rows. The result is valid until the next write to the table."""
        return self._flat.read().drop(KEY_RANGE)

    def read_ranges(self, ranges: Sequence[int]) -> DataFrame:
        """Read the given ranges, or the entire table if it is not partitioned yet."""
        return (
            self._ranged.read_partitions(ranges).drop(KEY_RANGE)
            if self.is_partitioned()
            else self.read()
        )

    def read_keys(
        self, keys_df: DataFrame, counts: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read the rows whose key appears in `keys_df`, scanning only the matching ranges.

        Pass `ranges_of(keys_df)` as `counts` if it has already been computed.
        """
        ranges, lookup_keys = self._locate(
            keys_df, self.ranges_of(keys_df) if counts is None else counts
        )
        existing_df = self.read_ranges(ranges)
        return existing_df.join(
            lookup_keys, existing_df[self.key] == lookup_keys["_key"], "left_semi"
        )

    def ranges(self) -> KeyRanges:
        return KeyRanges(map(int, self._ranged.partitions()))

    def ranges_of(self, keys_df: DataFrame) -> Counter[int]:
        """Count the non-null keys of `keys_df` per range."""
        return Counter(self._rows_by_range(self.ranges(), keys_df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, unpartitioned and without a shuffle."""
        self._flat.replace(df)

    def replace_in_ranges(
        self, df: DataFrame, *key_dfs: DataFrame, size: int | None = None
    ) -> None:
        """Overwrite the table with `df`, partitioned by key range. `df` must have one row per key.

        Pass `key_dfs` to compute the bounds from cheaper inputs, and their row count as `size` to skip counting.
        """
        full_range, dfs = KeyRanges(), key_dfs or [df]
        counts = (
            self._rows_by_range(full_range, *dfs)
            if size is None
            else {full_range.bounds[0]: size}
        )
        ranges = self._cut(full_range, counts, *dfs)
        self._ranged.replace(self._with_range(df, ranges), ranges.bounds)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. In a partitioned table, their keys must be new."""
        self.recover()
        if self.is_partitioned():
            self._ranged.append(self._with_range(df, self.ranges()))
        else:
            self._flat.append(df)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        ignore: Collection[str] = (),
        size: int | None = None,
    ) -> list[int]:
        """Replace the rows matching the batch's keys with `merge_fn(matched_df)`, which must have one row per key.

        Rows that differ only in the `ignore` columns are treated as unchanged. `batch_df` is evaluated several
        times and must be deterministic. If the combined row count of the table and the batch is known, pass it
        as `size` to avoid scanning both on the first merge.

        If `merge_fn` flags retained rows in an `UNCHANGED` column (null for all other rows), the unflagged rows
        are written without change detection. Returns the batch's key ranges and any new ranges split from them.
        """
        self.recover()
        if not self.is_partitioned():
            existing_df = self.read() if self.exists() else batch_df.limit(0)
            self.replace_in_ranges(
                merge_fn(existing_df).drop(UNCHANGED), existing_df, batch_df, size=size
            )
            return sorted(map(int, self._ranged.partitions()))
        old_ranges = self.ranges()
        counts = self.ranges_of(batch_df)
        matched_df = self.read_keys(batch_df, counts)
        changed_df = materialize(
            _get_changed_rows(merge_fn(matched_df), matched_df, ignore)
        )
        self.apply(changed_df, replacing=changed_df)
        return sorted({*counts, *self.ranges().added_to(old_ranges)})

    def upsert(self, batch_df: DataFrame, version_columns: Sequence[str]) -> list[int]:
        """Keep the latest row per non-null key by `version_columns`, and return the ranges as `merge` does.

        Ties keep the existing row, so replaying a batch rewrites nothing.
        """

        def get_latest_rows(existing_df: DataFrame) -> DataFrame:
            union_df = existing_df.withColumn(UNCHANGED, lit(True)).unionByName(
                batch_df, allowMissingColumns=True
            )
            return latest_per_key(union_df, [self.key], [*version_columns, UNCHANGED])

        return self.merge(batch_df, get_latest_rows)

    def apply(self, df: DataFrame, replacing: DataFrame) -> None:
        """Delete the rows whose key is in `replacing` and insert `df`, whose keys must all be in `replacing`.

        Other rows in the affected ranges are copied without a shuffle, unless there are too many keys to broadcast.
        """
        self.recover()
        counts = self.ranges_of(replacing)
        affected_ranges, delete_keys = self._locate(replacing, counts)
        existing_df = (
            self.read_ranges(affected_ranges) if self.exists() else df.limit(0)
        )
        retained_df = existing_df.join(
            delete_keys, existing_df[self.key] == delete_keys["_key"], "left_anti"
        )
        if not self.is_partitioned():
            self.replace_in_ranges(
                retained_df.unionByName(df, allowMissingColumns=True), existing_df, df
            )
        elif affected_ranges:
            old_ranges = self.ranges()
            ranges = self._cut(
                old_ranges, counts + self.ranges_of(existing_df), existing_df, df
            )
            targets = [*affected_ranges, *ranges.added_to(old_ranges)]
            self._ranged.replace_partitions(
                self._with_range(df, ranges),
                targets,
                copied=self._with_range(retained_df, ranges).coalesce(len(targets)),
            )

    def _locate(
        self, df: DataFrame, counts: Mapping[int, int]
    ) -> tuple[list[int], DataFrame]:
        """Return the key ranges and the keys aliased as `_key`, with a broadcast hint for small integer key sets."""
        is_small = sum(counts.values()) <= MAX_BROADCAST_KEYS and isinstance(
            df.schema[self.key].dataType, IntegralType
        )
        keys_df = df.select(col(self.key).alias("_key"))
        return sorted(counts), broadcast(keys_df) if is_small else keys_df.distinct()

    def _cut(
        self, ranges: KeyRanges, counts: Mapping[int, int], *dfs: DataFrame
    ) -> KeyRanges:
        """Split oversized ranges at bounds sampled from the keys of `dfs`.

        `counts` are upper bounds (a replaced key counts twice), so a range is split only if its sample is oversized.
        """
        scaled_size = max(
            len(ranges.bounds) * _RANGE_GROWTH,
            math.isqrt(sum(counts.values()) * _RANGE_GROWTH),
        )
        target_size = min(self.rows_per_range, scaled_size)
        if not (
            oversized := [
                bound for bound, count in counts.items() if count > 1.5 * target_size
            ]
        ):
            return ranges
        sample_interval = max(1, target_size // _SAMPLES_PER_RANGE)
        position = col("position")
        is_sampled = (pmod(xxhash64(position), sample_interval) == 0) & ranges.holding(
            position
        ).isin(oversized)
        # This simple predicate is pushed down to the scan, which then skips the files of lower ranges.
        candidates_df = self._positions(*dfs).where(position >= min(oversized))
        sample = sorted(
            candidates_df.where(is_sampled).distinct().toArrow()["position"].to_pylist()
        )
        keys_by_range = [
            list(keys)
            for _, keys in groupby(sample, lambda key: bisect_right(ranges.bounds, key))
        ]
        stride = target_size // sample_interval
        split_points = [
            key
            for keys in keys_by_range
            if len(keys) > 1.5 * stride
            for key in keys[stride::stride]
        ]
        return KeyRanges([*ranges.bounds, *split_points])

    def _rows_by_range(self, ranges: KeyRanges, *dfs: DataFrame) -> dict[int, int]:
        return dict(
            self._positions(*dfs)
            .groupBy(ranges.holding(col("position")))
            .count()
            .collect()
        )

    def _positions(self, *dfs: DataFrame) -> DataFrame:
        non_null_dfs = [df.dropna(subset=self.key) for df in dfs]
        return union_all(
            df.select(self._position(df).alias("position")) for df in non_null_dfs
        )

    def _position(self, df: DataFrame) -> Column:
        is_integer = isinstance(df.schema[self.key].dataType, IntegralType)
        return col(self.key).cast("bigint") if is_integer else xxhash64(self.key)

    def _with_range(self, df: DataFrame, ranges: KeyRanges) -> DataFrame:
        return df.withColumn(KEY_RANGE, ranges.holding(self._position(df)))


def _get_changed_rows(
    new_df: DataFrame, old_df: DataFrame, ignore: Collection[str]
) -> DataFrame:
    if UNCHANGED in new_df.columns:
        return new_df.where(isnull(UNCHANGED)).drop(UNCHANGED)
    content = struct(
        *[exact_column(name) for name in new_df.columns if name not in ignore]
    ).alias("_content")
    old_content_df = (
        new_df.limit(0).unionByName(old_df, allowMissingColumns=True).select(content)
    )
    return (
        new_df.select("*", content)
        .join(old_content_df, "_content", "left_anti")
        .drop("_content")
    )
