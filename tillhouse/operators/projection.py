"""Projections driven by a DataFrame's own schema or by a declared schema."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from tillhouse.functions.columns import exact_column
from tillhouse.functions.text import empty_to_null


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in `excluded`, in order. Matching is case-insensitive and ignores unknown names."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def star(
    df: DataFrame,
    except_: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select all but the excluded columns. A name in `rename` overrides the prefix and suffix."""
    new_names = {old.lower(): new for old, new in (rename or {}).items()}
    return df.select(
        [
            exact_column(name).alias(
                new_names.get(name.lower(), f"{prefix}{name}{suffix}")
            )
            for name in columns_except(df, except_)
        ]
    )


def conform_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the declared columns and cast them to their declared types. An invalid cast raises an error."""
    return df.select(
        [
            exact_column(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )


def standardize_text(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply a cleaning function, such as `trim_upper`, to each named column."""
    return df.withColumns(
        {name: clean(exact_column(name)) for name, clean in rules.items()}
    )


def empty_strings_to_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace empty strings with null in all string columns, or only those in `columns`. Values are not trimmed."""
    skipped = [] if columns is None else columns_except(df, columns)
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return standardize_text(
        df, {name: empty_to_null for name in string_columns if name not in skipped}
    )
