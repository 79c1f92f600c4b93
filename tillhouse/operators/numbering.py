"""Gapless row numbering without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    shiftright,
    xxhash64,
)

SLICE_BITS = 14


def with_serial_number(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add deterministic row numbers starting at 1, ordered by a hash of the unique `key`.

    The hash range is split into 2 ** `SLICE_BITS` slices. Each is numbered separately and offset by the total
    row count of the preceding slices. The key column is read twice.
    """
    sliced = df.withColumn("_slice", shiftright(xxhash64(key), 64 - SLICE_BITS))
    sizes = sliced.groupBy("_slice").agg(count("*").alias("_rows"))
    preceding_rows = F.sum("_rows").over(Window.orderBy("_slice")) - col("_rows")
    offsets = broadcast(sizes.select("_slice", preceding_rows.alias("_earlier")))
    numbered = sliced.withColumn(
        output_col, row_number().over(Window.partitionBy("_slice").orderBy(key))
    )
    with_offset = numbered.join(offsets, "_slice").withColumn(
        output_col, col(output_col) + col("_earlier")
    )
    return with_offset.drop("_slice", "_earlier")
