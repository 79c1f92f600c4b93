"""A text file reader that adds file metadata and line positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    url_decode,
)


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` under `path`, including blank lines, with its `file_name`, `file_path` and `written_at`.

    `position` is increasing but not consecutive within a file, and `is_first` flags the first line. Lines are
    numbered per input split, so a large file is still processed in parallel.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select("value", "_metadata")
    indexed_lines = lines.select(
        "value", "_metadata.*", monotonically_increasing_id().alias("read_order")
    )
    split_row_number = row_number().over(
        Window.partitionBy("file_path", "file_block_start").orderBy("read_order")
    )
    # Only the first split can start a line on both its first and last byte, so number it from zero.
    position = (
        col("file_block_start")
        + split_row_number
        - (col("file_block_start") == 0).cast("int")
    )
    return indexed_lines.withColumn("position", position).select(
        col("value").alias("line"),
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
        "file_path",
        col("file_modification_time").alias("written_at"),
        "position",
        (col("position") == 0).alias("is_first"),
    )
