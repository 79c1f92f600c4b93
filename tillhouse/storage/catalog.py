"""Helpers for registering stored tables as catalog views and building a data dictionary."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline

from tillhouse.functions.columns import exact_column
from tillhouse.operators.literals import literal_array
from tillhouse.operators.unions import union_all
from tillhouse.session import map_concurrently

# Spark replaces a view with a non-atomic drop and create, so threads must lock on the view name.
_NAME_LOCKS: dict[str, Lock] = {}


def publish_view(
    spark: SparkSession,
    schema: str,
    name: str,
    path: object,
    columns: Sequence[str],
    evolving: bool = False,
) -> None:
    """Create or replace the view `schema.name` over `columns` of a Parquet directory. Each query re-lists the files."""
    view = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
    relation = f"parquet.{_quote_identifier(str(path))} WITH (mergeSchema = {evolving})"
    with _NAME_LOCKS.setdefault(view, Lock()):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(map(_quote_identifier, columns))} FROM {relation}"
        )


def build_data_dictionary(
    spark: SparkSession, tables: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each column's position, type and null count for the (schema, name) tables, scanning each table once."""

    def profile_table(table: tuple[str, str]) -> DataFrame:
        df = spark.table(".".join(map(_quote_identifier, table)))
        column_metadata = literal_array(
            [
                (*table, name.lower(), position, data_type)
                for position, (name, data_type) in enumerate(df.dtypes, 1)
            ],
            "schema_name string, table_name string, column_name string, position int, data_type string",
        )
        non_null_counts = array(*[count(exact_column(name)) for name in df.columns])
        column_stats = df.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        ).select(inline(column_metadata), "*")
        return column_stats.withColumn(
            "null_count", expr("row_count - filled[position - 1]")
        ).drop("filled")

    return union_all(map_concurrently(spark, profile_table, tables))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
