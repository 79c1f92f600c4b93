"""Filter a large table by the keys of a much smaller batch, without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, shiftright

from tillhouse.operators.joins import lookup_join, salted_lookup_join
from tillhouse.operators.unions import union_all
from tillhouse.storage.scratch import materialize

MAX_BROADCAST_KEYS = 500_000
_BLOCK_BITS = 8


class KeySet:
    """The distinct values of the integer column `key` across `tables`, materialized once to filter other tables.

    A set of at most `broadcast_limit` keys is broadcast. A larger set is coarsened into blocks of adjacent
    ids until the blocks can be broadcast as a prefilter, and only rows in a matching block are shuffled for
    the exact join. Batch keys cluster around recent ids, so few rows pass the prefilter.
    """

    def __init__(
        self, key: str, *tables: DataFrame, broadcast_limit: int = MAX_BROADCAST_KEYS
    ):
        self.key = key
        self.keys = materialize(
            union_all(table.select(key) for table in tables).dropna().distinct()
        )
        self._blocks = self.keys.toDF("_block")
        self._shift = 0
        while self._shift + _BLOCK_BITS < 64 and self._blocks.count() > broadcast_limit:
            coarser_block = shiftright("_block", _BLOCK_BITS).alias("_block")
            self._blocks = materialize(self._blocks.select(coarser_block).distinct())
            self._shift += _BLOCK_BITS

    def filter(self, df: DataFrame, *salt_by: str) -> DataFrame:
        """Return the rows of `df` whose key is in the set. For skewed keys, pass `salt_by` columns to salt the join."""
        candidates = self._join_blocks(df, "left_semi")
        if not self._shift:
            return candidates
        if salt_by:
            return salted_lookup_join(
                candidates, self.keys, self.key, salt_by, "left_semi"
            )
        return lookup_join(candidates, self.keys, self.key, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is null or not in the set. For a large set, `df` is read twice."""
        unmatched = self._join_blocks(df, "left_anti")
        if not self._shift:
            return unmatched
        return unmatched.unionByName(
            lookup_join(
                self._join_blocks(df, "left_semi"), self.keys, self.key, "left_anti"
            )
        )

    def _join_blocks(self, df: DataFrame, how: str) -> DataFrame:
        block = shiftright(col(self.key).cast("bigint"), self._shift)
        return df.join(broadcast(self._blocks), block == col("_block"), how)
