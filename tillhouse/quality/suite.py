"""Define data quality checks and run them as a single Spark query."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, lit, struct, to_json, when

from tillhouse.functions.columns import to_expression
from tillhouse.operators.literals import literal_array
from tillhouse.operators.unions import union_all

BadRows = Column | str | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check.

    bad_rows: a predicate that is true for failing rows, or a function that returns the table's failing rows.
    where: a filter applied to the table before the check.
    weight: the number of failures each failing row counts as.
    failures: an aggregate over the failing rows that replaces the sum of weights; null counts as 0.
    warn_if, error_if: thresholds on the failure count, such as "> 100". None never triggers.
    labels: additional string columns to include in the result.
    """

    name: str
    table: DataFrame
    bad_rows: BadRows
    where: Column | str | None = None
    weight: Column | str = "1"
    failures: Column | str | None = None
    warn_if: str | None = "!= 0"
    error_if: str | None = "!= 0"
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_condition(self) -> bool:
        return isinstance(self.bad_rows, Column | str)

    def findings(self) -> DataFrame:
        """Return the failing rows for inspection or storage."""
        df = self.table if self.where is None else self.table.where(self.where)
        return df.where(self.bad_rows) if self.is_condition else self.bad_rows(df)


def custom_check(name: str, bad_rows: DataFrame, **options: Any) -> Check:
    """Create a check from any query that returns failing rows."""
    return Check(name, bad_rows, "true", **options)


def run_checks(checks: Iterable[Check]) -> DataFrame:
    """Return one result row per check with its labels, `name`, `failures`, `should_warn` and `should_error`.

    All predicates on the same table are counted in a single scan.
    """
    checks = list(checks)
    counts = []
    aggregates_by_table = defaultdict(dict)
    for check_id, check in enumerate(checks):
        if check.is_condition and check.failures is None:
            aggregates_by_table[check.table][check_id] = F.sum(_failure_weight(check))
        else:
            failures = (
                F.sum(to_expression(check.weight))
                if check.failures is None
                else to_expression(check.failures)
            )
            counts.append(_count_failures(check.findings(), {check_id: failures}))
    counts += [
        _count_failures(table, aggregates)
        for table, aggregates in aggregates_by_table.items()
    ]
    return _with_check_metadata(union_all(counts), checks).select(
        "_check.*",
        "failures",
        _meets_threshold([check.warn_if for check in checks]).alias("should_warn"),
        _meets_threshold([check.error_if for check in checks]).alias("should_error"),
    )


def collect_failing_rows(checks: Iterable[Check]) -> DataFrame:
    """Union the failing rows of all checks, each serialized as JSON in `finding` after its check's labels and name."""
    checks = list(checks)
    row_json = to_json(
        struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    ).alias("finding")
    dfs = [
        check.findings().select(lit(check_id).alias("_number"), row_json)
        for check_id, check in enumerate(checks)
    ]
    return _with_check_metadata(union_all(dfs), checks).select("_check.*", "finding")


def _failure_weight(check: Check) -> Column:
    """Return a failing row's weight. The predicate is skipped outside the check's filter, where it might raise."""
    weight = when(to_expression(check.bad_rows), to_expression(check.weight))
    return weight if check.where is None else when(to_expression(check.where), weight)


def _count_failures(df: DataFrame, aggregates: Mapping[int, Column]) -> DataFrame:
    """Evaluate aggregates keyed by check id, returning one (_number, failures) row per check."""
    counts = df.agg(array(*aggregates.values()).cast("array<bigint>").alias("counts"))
    stack_args = ", ".join(
        f"{check_id}, coalesce(counts[{index}], 0)"
        for index, check_id in enumerate(aggregates)
    )
    return counts.selectExpr(
        f"stack({len(aggregates)}, {stack_args}) as (_number, failures)"
    )


def _with_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the labels and the name of each row's check as the struct `_check`."""
    labels = list(dict.fromkeys(label for check in checks for label in check.labels))
    schema = ", ".join(f"`{column}` string" for column in [*labels, "name"])
    metadata = literal_array(
        [[*map(check.labels.get, labels), check.name] for check in checks], schema
    )
    return df.withColumn("_check", get(metadata, "_number"))


def _meets_threshold(thresholds: Sequence[str | None]) -> Column:
    """Return a predicate that is true when `failures` meets the threshold of the row's check."""
    conditions = ", ".join(
        f"failures {threshold}" if threshold else "false" for threshold in thresholds
    )
    return expr(f"array({conditions})[_number]")
