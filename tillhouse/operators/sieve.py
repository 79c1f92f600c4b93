"""A bitmap prefilter that finds potential duplicate or orphan keys without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tillhouse.functions.columns import ColumnOrName, exact_column
from tillhouse.operators.keysets import MAX_BROADCAST_KEYS
from tillhouse.operators.unions import union_all


class KeyViolationFilter:
    """Flags every non-null key that is duplicated in `table`, or present in `children` but missing from `table`.

    Integer keys are aggregated into bitmaps, one per block of 64 adjacent values; a block with more rows than set
    bits contains a duplicate. String keys are counted by hash. The suspect bits are merged into at most `slots`
    rows, so they can be broadcast regardless of table size. False positives are possible, so an exact check must
    follow; all rows of a key are always flagged together. If neither method is safe, for example when a hash
    collision could hide an orphan, every key is flagged.

    The tables are re-read on each use and must be deterministic.

    group_by: non-null columns that define the groups within which keys are compared.
    owned: predicate selecting the parent rows of `table`. The other rows are treated as children.
    """

    def __init__(
        self,
        key: str,
        table: DataFrame,
        children: Sequence[DataFrame] = (),
        slots: int = MAX_BROADCAST_KEYS,
        group_by: Sequence[str] = (),
        owned: Column | bool = True,
    ):
        key_col = exact_column(key)
        one = lit(1).cast("bigint")
        keyed_dfs = [df.where(key_col.isNotNull()) for df in (table, *children)]
        key_types = [df.select(key_col).schema[0].dataType for df in keyed_dfs]
        if all(isinstance(data_type, IntegralType) for data_type in key_types):
            block = shiftright(key_col.cast("bigint"), 6)
            bit = call_function("shiftleft", one, key_col.bitwiseAND(63).cast("int"))
        elif key_types == [StringType()]:
            block, bit = xxhash64(key_col), one
        else:
            self._doubts = None
            return
        key_bits = union_all(
            df.select(
                *group_by,
                block.alias("block"),
                bit.alias("bit"),
                (lit(index == 0) & owned).alias("own")
            )
            for index, df in enumerate(keyed_dfs)
        )
        by_slot = _suspect_key_bitmaps(key_bits, group_by).groupBy(
            _slot([*group_by, "block"], slots).alias("_slot")
        )
        self._doubts = broadcast(
            by_slot.agg(_bit_or_or_zero(col("bits")).alias("_bits"))
        )
        self._in_doubt = (_slot([*group_by, block], slots) == col("_slot")) & (
            bit.bitwiseAND(col("_bits")) != 0
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is flagged. `df` is the parent table or one of its children."""
        return (
            df
            if self._doubts is None
            else df.join(self._doubts, self._in_doubt, "left_semi")
        )

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not flagged, the complement of `suspects`."""
        return (
            df.limit(0)
            if self._doubts is None
            else df.join(self._doubts, self._in_doubt, "left_anti")
        )


def _suspect_key_bitmaps(key_bits: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return a `bits` bitmap per `block` marking its orphan keys, or all its keys if a parent key is duplicated."""
    parent_bits = _bit_or_or_zero(when(col("own"), col("bit")))
    all_bits = _bit_or_or_zero(col("bit"))
    bits = when(count_if("own") > bit_count(parent_bits), all_bits).otherwise(
        all_bits.bitwiseXOR(parent_bits)
    )
    return (
        key_bits.groupBy(*group_by, "block")
        .agg(bits.alias("bits"))
        .where(col("bits") != 0)
    )


def _bit_or_or_zero(bits: Column) -> Column:
    return coalesce(bit_or(bits), lit(0))


def _slot(block_cols: Sequence[ColumnOrName], slots: int) -> Column:
    """Hash a block to a slot.

    The result is non-nullable, so Spark infers no null filter for any join type and all joins reuse one broadcast.
    """
    return coalesce(pmod(xxhash64(*block_cols), lit(slots)), lit(0))
