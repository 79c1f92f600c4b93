"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.bronze import bronze_schema


class SimulatedCrash(BaseException):
    """Simulated process termination. Extends BaseException so retry logic does not catch it."""


def utc_datetime(day: int, hour: int = 0, month: int = 1) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=UTC)


def create_df(spark, schema, *records):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(struct.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(struct)), struct
    )


def create_bronze_df(spark, entity, *records):
    """Create a bronze DataFrame from dicts, using defaults for missing metadata."""
    defaults = {"_extracted_at": utc_datetime(1), "_generation_id": 1}
    return create_df(
        spark,
        bronze_schema(entity),
        *[{"_raw_id": repr(record), **defaults, **record} for record in records],
    )


def create_bigint_df(spark, *values, column="n"):
    return create_df(spark, f"{column} bigint", *[(value,) for value in values])


def evaluate(spark, expression, schema, *records) -> list:
    """Evaluate the expression for each record, in order. Single-column records may be passed as scalars."""
    df = create_df(
        spark,
        schema,
        *[record if isinstance(record, tuple) else (record,) for record in records],
    )
    return [value for (value,) in collect_tuples(df.select(expression))]


def list_data_files(folder) -> set[str]:
    return {
        str(file.relative_to(str(folder)))
        for file in Path(str(folder)).rglob("*.parquet")
    }


def collect_tuples(table) -> list[tuple]:
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def rows(df, *columns) -> Counter:
    """Collect the rows as a multiset, ignoring order and preserving duplicates."""
    return Counter(collect_tuples(df.select(*columns) if columns else df))


def to_multiset(*records) -> Counter:
    return Counter(
        record if isinstance(record, tuple) else (record,) for record in records
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {file.stem} as from '{file}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    """Assert that the schema and rows match the DuckDB query result. Only floats are compared with a tolerance."""
    expected = run_sql(data_dir, query)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows, expected_rows = (
        sorted(collect_tuples(table), key=_row_sort_key) for table in (df, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crashing(owner, method: str, on_call: int = 1):
    """Patch a method to raise SimulatedCrash on the given call, and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call), pytest.raises(SimulatedCrash):
        yield


def _row_sort_key(row: tuple) -> list:
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-7, abs_tol=1e-9)
    return ours == theirs
