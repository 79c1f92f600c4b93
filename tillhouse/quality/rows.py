"""Row-level checks. Nulls pass every check except the not-null check.

Each is also available as a predicate that is true for failing rows, so multiple checks can share one scan.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, trim, when

from tillhouse.functions.columns import ColumnOrName, to_column, to_expression


def is_out_of_range(
    column: ColumnOrName,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> Column:
    """Return a predicate for out-of-range values. Each bound is optional and may be a literal or a column."""
    value = to_column(column)
    compare = operator.lt if inclusive else operator.le
    too_low = lit(False) if min_value is None else compare(value, lit(min_value))
    too_high = lit(False) if max_value is None else compare(lit(max_value), value)
    return too_low | too_high


def is_empty_string(column: ColumnOrName, trim_whitespace: bool = True) -> Column:
    """Return a predicate for empty strings, including space-only strings if `trim_whitespace` is set."""
    return (trim(column) if trim_whitespace else to_column(column)) == ""


def check_not_null(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return rows where the column is null."""
    return df.where(isnull(column))


def check_accepted_range(
    df: DataFrame,
    column: ColumnOrName,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is outside the bounds."""
    return df.where(is_out_of_range(column, min_value, max_value, inclusive))


def check_not_empty_string(
    df: DataFrame, column: ColumnOrName, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows with an empty string, including space-only strings if `trim_whitespace` is set."""
    return df.where(is_empty_string(column, trim_whitespace))


def check_expression(
    df: DataFrame, expression: Column | str, column: str | None = None
) -> DataFrame:
    """Return rows where `expression` is false. With `column`, it is a SQL fragment after the name, like "> 0"."""
    return df.where(
        ~to_expression(expression if column is None else f"{column} {expression}")
    )


def check_rules(
    df: DataFrame, failure_conditions: Mapping[str, Column], rule_col: str = "rule_name"
) -> DataFrame:
    """Return one row per input row and violated rule in a single scan, with the rule name in `rule_col`."""
    failing_rows = df.where(reduce(operator.or_, failure_conditions.values()))
    violations = array(
        [when(condition, name) for name, condition in failure_conditions.items()]
    )
    return failing_rows.select(explode(violations).alias(rule_col), "*").where(
        col(rule_col).isNotNull()
    )
