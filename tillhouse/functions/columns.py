"""Helpers for converting column names and SQL expressions to Column objects."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def to_expression(expression: Column | str) -> Column:
    """Parse a SQL expression string, or return an existing Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def exact_column(name: str) -> Column:
    """Reference a column by its quoted name, since schema field names may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
