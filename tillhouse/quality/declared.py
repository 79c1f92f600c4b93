"""Check suites declared in TOML, so that checks can be added without writing Python.

Each `[[check]]` has a `name`, a `table`, and either `bad_rows` (an SQL condition) or a `test` from `TESTS`
with the `arguments` for its function. `derive` adds or replaces columns using SQL expressions before the check
runs. All other keys, such as `where`, `failures`, `warn_if` and `error_if`, are passed to `Check`.
"""

import tomllib
from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.quality import comparisons, groups, keys, rows, sequences, values, volume
from tillhouse.quality.suite import Check

TESTS = {
    "not_null": rows.check_not_null,
    "accepted_range": rows.check_accepted_range,
    "not_empty_string": rows.check_not_empty_string,
    "expression": rows.check_expression,
    "unique": keys.check_unique,
    "unique_combination": keys.check_unique_combination,
    "relationships": keys.check_relationships,
    "relationships_where": keys.check_relationships_where,
    "accepted_values": values.check_accepted_values,
    "not_accepted_values": values.check_not_accepted_values,
    "value_distribution": values.check_value_distribution,
    "not_null_proportion": groups.check_not_null_proportion,
    "at_least_one": groups.check_at_least_one,
    "not_constant": groups.check_not_constant,
    "recency": groups.check_recency,
    "sequential_values": sequences.check_sequential_values,
    "exclusive_ranges": sequences.check_exclusive_ranges,
    "row_count": volume.check_row_count,
    "equal_rowcount": comparisons.check_equal_rowcount,
    "fewer_rows_than": comparisons.check_fewer_rows_than,
    "cardinality_equality": comparisons.check_cardinality_equality,
    "equality": comparisons.check_equality,
}

# Failure count expressions for the tests whose failure count is not simply the number of rows returned.
DEFAULT_FAILURES = {
    "equal_rowcount": "sum(diff_count)",
    "fewer_rows_than": "sum(row_count_delta)",
    "equality": "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))",
}

# The arguments whose value is the name of another table.
TABLE_ARGUMENTS = ("to", "b")


def parse_checks(toml_text: str, load_table: Callable[[str], DataFrame]) -> list[Check]:
    """Parse checks from a TOML string. Each table is loaded once, so its conditions share a scan."""
    load_cached = cache(load_table)
    return [
        _build_check(load_cached, **entry)
        for entry in tomllib.loads(toml_text)["check"]
    ]


def _build_check(
    load_table: Callable[[str], DataFrame],
    name: str,
    table: str,
    test: str | None = None,
    arguments: Mapping[str, Any] | None = None,
    derive: Mapping[str, str] | None = None,
    **options: Any,
) -> Check:
    if (test is None) == ("bad_rows" not in options):
        raise ValueError(f"check {name!r} needs either a test or bad_rows")
    df = load_table(table)
    if derive:
        df = df.withColumns(
            {column: expr(expression) for column, expression in derive.items()}
        )
    if test is None:
        return Check(name, df, **options)
    if test not in TESTS:
        raise ValueError(
            f"check {name!r} names the test {test!r}, which is not one of {sorted(TESTS)}"
        )
    test_kwargs = {
        key: load_table(value) if key in TABLE_ARGUMENTS else value
        for key, value in (arguments or {}).items()
    }
    return Check(
        name,
        df,
        partial(TESTS[test], **test_kwargs),
        **{"failures": DEFAULT_FAILURES.get(test), **options},
    )
