"""Small tables built from values on the driver, such as the rows of a run report."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Rows = Iterable[Sequence[str | float | bool | None]]


def literal_array(rows: Rows, schema: StructType | str) -> Column:
    """Build a literal array of structs. The rows are sent to the JVM as one JSON string, not value by value."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(row_type))


def literal_table(
    spark: SparkSession, rows: Rows, schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a literal, avoiding the Python workers that `createDataFrame` starts on read."""
    rows = list(rows)
    df = spark.range(1, numPartitions=1).select(inline(literal_array(rows, schema)))
    return df if rows else df.limit(0)
