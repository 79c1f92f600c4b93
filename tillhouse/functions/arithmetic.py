"""Null-safe arithmetic, division-by-zero handling and equal-width bucketing."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, when
from pyspark.sql.types import DecimalType

from tillhouse.functions.columns import ColumnOrName, to_column

MONEY_TOTAL_TYPE = "decimal(38,2)"


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """The exact sum of an amount in cents. Nulls are skipped, and a sum of nothing is 0."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def safe_add(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Add the columns, treating null as 0."""
    return reduce(operator.add, map(or_zero, others), or_zero(first))


def safe_subtract(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Subtract the other columns from the first, treating null as 0."""
    return reduce(operator.sub, map(or_zero, others), or_zero(first))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if either is null or the denominator is 0."""
    return to_column(numerator) / nullifzero(denominator)


def exact_bucket(
    value: ColumnOrName, low: Decimal, high: Decimal, num_buckets: int, scale: int
) -> Column:
    """Compute Spark's `width_bucket` in decimal arithmetic for values with `scale` decimal places.

    The built-in uses doubles and can assign a boundary value to the previous bucket.
    """
    value = to_column(value)
    scale = max(scale, -low.as_tuple().exponent, -high.as_tuple().exponent)
    integer_digits = len(str(int(max(abs(low), abs(high)))))
    # In-range values fit this type, which leaves Spark enough precision to multiply without rounding.
    narrow_type = DecimalType(integer_digits + scale, scale)
    offset = value.cast(narrow_type) - lit(low).cast(narrow_type)
    bucket = call_function("div", offset * num_buckets, lit(high - low)) + 1
    return (
        when(value < low, 0)
        .when(value >= high, num_buckets + 1)
        .otherwise(bucket)
        .cast("int")
    )
