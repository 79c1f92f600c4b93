"""Helpers for discovering sharded tables by name and unioning them.

Patterns use case-insensitive SQL LIKE syntax: % matches any string, _ matches one character, and a backslash
escapes the next character. Extra keyword arguments are passed to `union_relations`.
"""

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.unions import union_relations
from tillhouse.sources.folder import read_tables, table_names

_WILDCARDS = {"%": ".*", "_": "."}


def matches_like_pattern(name: str, pattern: str) -> bool:
    """Return whether the entire name matches the LIKE pattern."""
    tokens = re.findall(r"\\?.", pattern)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token[-1]) for token in tokens)
    return re.fullmatch(regex, name, re.IGNORECASE) is not None


def find_tables_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return matching catalog tables and views, keyed by lowercase `schema.table`."""
    schemas = [row.namespace for row in spark.sql("SHOW SCHEMAS").collect()]
    return {
        f"{schema}.{table.tableName}".lower(): spark.table(
            f"{schema}.`{table.tableName}`"
        )
        for schema in schemas
        if matches_like_pattern(schema.strip("`"), schema_pattern)
        for table in spark.sql(f"SHOW TABLES IN {schema}").collect()
        if not table.isTemporary
        and matches_like_pattern(table.tableName, table_pattern)
        and not matches_like_pattern(table.tableName, exclude)
    }


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    **options: Any,
) -> DataFrame:
    """Union the catalog tables that match both patterns, skipping those whose name matches `exclude`."""
    return union_relations(
        find_tables_by_pattern(spark, schema_pattern, table_pattern, exclude), **options
    )


def union_by_prefix(
    spark: SparkSession, schema: str, prefix: str, exclude: str = "", **options: Any
) -> DataFrame:
    """Union the tables in `schema` whose name starts with `prefix`. An _ in the prefix is still a wildcard."""
    return union_by_pattern(spark, schema, f"{prefix}%", exclude, **options)


def union_folder_by_prefix(
    spark: SparkSession, folder: str, prefix: str, **options: Any
) -> DataFrame:
    """Union the tables in `folder` whose name starts with the literal `prefix`, ignoring case."""
    names = [
        name
        for name in table_names(spark, folder)
        if name.lower().startswith(prefix.lower())
    ]
    tables = zip(map(str.lower, names), read_tables(spark, folder, *names), strict=True)
    return union_relations(dict(tables), **options)
