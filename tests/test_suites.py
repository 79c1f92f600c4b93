import json
from collections import Counter
from functools import partial

import pytest

from tests.support import (
    utc_datetime,
    to_multiset,
    create_df,
    create_bigint_df,
    rows,
    collect_tuples,
)
from tillhouse.jobs import layers
from tillhouse.quality.declared import TESTS, parse_checks
from tillhouse.quality.keys import check_unique
from tillhouse.quality.layer_tests import ColumnTests, silver_checks
from tillhouse.quality.suite import (
    Check,
    custom_check,
    collect_failing_rows,
    run_checks,
)
from tillhouse.storage.lakehouse import SILVER

# Maps each declarative check type to its arguments and expected failure count on the `open_table` tables.
CHECK_DEFINITIONS = {
    "not_null": ('column = "n"', 1),
    "accepted_range": ('column = "n", min_value = 2', 2),
    "not_empty_string": ('column = "s"', 1),
    "expression": ('expression = "n < 4"', 1),
    "unique": ('column = "n"', 1),
    "unique_combination": ('columns = ["n", "s"]', 0),
    "relationships": ('column = "n", to = "other", field = "n"', 2),
    "relationships_where": (
        'column = "n", to = "other", field = "n", to_condition = "n > 4"',
        3,
    ),
    "accepted_values": ('column = "s", values = ["a"]', 2),
    "not_accepted_values": ('column = "s", values = ["a"]', 1),
    "value_distribution": ('column = "s", bounds = { a = [0.5, 1], b = [0.5, 1] }', 2),
    "not_null_proportion": ('column = "n", at_least = 0.8', 1),
    "at_least_one": ('column = "n", group_by = ["s"]', 1),
    "not_constant": ('column = "t"', 1),
    "recency": (
        'field = "t", datepart = "day", interval = 1, as_of = 2024-01-03T00:00:00Z',
        1,
    ),
    "sequential_values": ('column = "n"', 2),
    "exclusive_ranges": (
        'lower = "n", upper = "n", zero_length_range_allowed = true',
        1,
    ),
    "row_count": ("min_rows = 5", 1),
    "equal_rowcount": ('b = "other"', 3),
    "fewer_rows_than": ('b = "other"', 3),
    "cardinality_equality": ('column = "n", b = "other", field = "n"', 2),
    "equality": ('b = "other", compare_columns = ["n"]', 4),
}


@pytest.fixture
def open_table(spark):
    records = [
        (n, s, utc_datetime(1)) for n, s in ((1, "a"), (1, "b"), (4, "a"), (None, ""))
    ]
    return {
        "checked": create_df(spark, "n bigint, s string, t timestamp", *records),
        "other": create_bigint_df(spark, 4),
    }.get


def test_checks_apply_filters_failure_expressions_and_thresholds(spark):
    df = create_bigint_df(spark, 0, 2, 2, 2, None)
    find_duplicates = partial(check_unique, column="n")
    checks = [
        Check("clean", df, "n < 0"),
        Check("guarded", df, "4 / n = 2", where="n != 0", error_if="> 3"),
        Check("weighted", df, "n > 0", weight="n", warn_if=None),
        Check("values", df, find_duplicates),
        Check(
            "rows",
            df,
            find_duplicates,
            failures="sum(n_records)",
            warn_if="> 3",
            error_if="> 3",
        ),
        Check(
            "sum of nothing",
            df,
            find_duplicates,
            where="n = 0",
            failures="sum(n_records)",
        ),
        custom_check("own query", df.where("n is null")),
    ]
    assert rows(run_checks(checks)) == to_multiset(
        ("clean", 0, False, False),
        ("guarded", 3, True, False),
        ("weighted", 6, False, True),
        ("values", 1, True, True),
        ("rows", 3, False, False),
        ("sum of nothing", 0, False, False),
        ("own query", 1, True, True),
    )


def test_collects_failing_rows_with_labels(spark):
    failing_rows_df = collect_failing_rows(
        [
            Check(
                "filled",
                create_bigint_df(spark, 1, None),
                "n is null",
                labels={"team": "till"},
            )
        ]
    )
    assert rows(failing_rows_df) == to_multiset(("till", "filled", '{"n":null}'))


def test_key_checks_count_duplicate_values_and_orphan_rows(spark):
    tests = ColumnTests(
        {
            "parent": create_bigint_df(spark, 1, 1, 1, 2, None, None),
            "child": create_bigint_df(spark, 1, 3, 3, 4, None),
        }
    )
    tests.unique("parent", "n", parent_of=["child"])
    assert rows(run_checks(tests), "name", "failures") == to_multiset(
        ("parent.n.unique", 1), ("child.n.relationships", 3)
    )


def test_all_check_types_can_be_declared_in_config(open_table):
    config_toml = "".join(
        f'[[check]]\nname = "{test}"\ntable = "checked"\ntest = "{test}"\narguments = {{ {CHECK_DEFINITIONS[test][0]} }}\n'
        for test in TESTS
    )
    results_df = run_checks(parse_checks(config_toml, open_table)).select(
        "name", "failures"
    )
    assert dict(collect_tuples(results_df)) == {
        test: failures for test, (_, failures) in CHECK_DEFINITIONS.items()
    }


@pytest.mark.parametrize(
    "definition", ["", 'test = "uniqe"', 'test = "unique"\nbad_rows = "true"']
)
def test_invalid_definition_raises_error_with_check_name(open_table, definition):
    with pytest.raises(ValueError, match="'mine'"):
        parse_checks(
            f'[[check]]\nname = "mine"\ntable = "checked"\n{definition}', open_table
        )


def test_silver_findings_match_failure_counts(spark, odd_data, lakehouse):
    results_df = layers.silver_build(spark, odd_data, str(lakehouse.root))
    expected = Counter({row[:3]: row[3] for row in collect_tuples(results_df)})
    actual = Counter()
    for model, column, test, finding in collect_tuples(
        layers.silver_test_findings(spark, odd_data, str(lakehouse.root))
    ):
        actual[model, column, test] += (
            json.loads(finding)[model] if test == "relationships" else 1
        )
    assert actual == expected
    assert actual.total() > 0


def test_silver_checks_pass_after_invalid_rows_are_quarantined(
    spark, odd_data, lakehouse
):
    layers.silver_quarantine(spark, odd_data, str(lakehouse.root))
    silver = lakehouse.scan_layer(SILVER)
    assert rows(run_checks(silver_checks(silver)), "failures") == to_multiset(*[0] * 23)
    assert not any(df.isEmpty() for df in silver.values())
