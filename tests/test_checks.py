"""Test passing cases, failing cases and null handling for each data quality check."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from tests.support import utc_datetime, to_multiset, create_df, create_bigint_df, rows
from tillhouse.quality import comparisons, groups, keys, sequences, values, volume
from tillhouse.quality import rows as row_checks
from tillhouse.quality.reconcile import reconcile


@pytest.fixture(scope="module")
def table(spark):
    return create_df(
        spark,
        "g string, n int",
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("b", 5),
        ("c", None),
        ("c", None),
    )


class TestRows:
    def test_not_null(self, table):
        assert rows(row_checks.check_not_null(table, "n"), "g") == to_multiset("c", "c")
        assert not rows(row_checks.check_not_null(table, "g"))

    @pytest.mark.parametrize(
        ("bounds", "found"),
        [
            ({"min_value": 1, "max_value": 5}, []),
            ({"min_value": 1, "max_value": 5, "inclusive": False}, [1, 1, 5]),
            ({"max_value": 2}, [5]),
            ({}, []),
        ],
    )
    def test_accepted_range(self, table, bounds, found):
        assert rows(
            row_checks.check_accepted_range(table, "n", **bounds), "n"
        ) == to_multiset(*found)

    def test_accepted_range_supports_column_bounds(self, table):
        assert rows(
            row_checks.check_accepted_range(table, "n", max_value=length("g") * 2), "n"
        ) == to_multiset(5)

    def test_expression_passes_when_result_is_null(self, table):
        assert rows(row_checks.check_expression(table, "n < 5"), "n") == to_multiset(5)
        assert rows(
            row_checks.check_expression(table, "> 1", column="n"), "n"
        ) == to_multiset(1, 1)

    def test_not_empty_string(self, spark):
        df = create_df(spark, "s string", ("",), ("  ",), ("\t",), (None,), ("x",))
        assert rows(row_checks.check_not_empty_string(df, "s")) == to_multiset("", "  ")
        assert rows(
            row_checks.check_not_empty_string(df, "s", trim_whitespace=False)
        ) == to_multiset("")

    def test_reports_row_once_per_violated_rule(self, table):
        violations_df = row_checks.check_rules(
            table, {"large": col("n") > 1, "huge": col("n") > 4}
        )
        assert rows(violations_df, "rule_name", "n") == to_multiset(
            ("large", 2), ("large", 5), ("huge", 5)
        )


class TestKeys:
    def test_nulls_count_as_duplicates_only_in_composite_keys(self, table):
        assert rows(keys.check_unique(table, "n")) == to_multiset((1, 2))
        assert rows(keys.check_unique_combination(table, ["g", "n"])) == to_multiset(
            ("a", 1, 2), ("c", None, 2)
        )

    def test_null_or_duplicate_parent_keys_do_not_affect_orphan_detection(
        self, spark, table
    ):
        parent_df = create_bigint_df(spark, 2, 2, None, column="id")
        assert rows(
            keys.check_relationships(table, "n", parent_df, "id"), "from_field"
        ) == to_multiset(1, 1, 5)

    def test_self_referencing_relationship_filters_both_sides(self, table):
        assert rows(
            keys.check_relationships_where(table, "n", table, "n", "g = 'b'", "n < 5"),
            "n",
        ) == to_multiset(5)


class TestValues:
    def test_accepted_and_forbidden_values(self, table):
        assert rows(values.check_accepted_values(table, "n", [2, 5])) == to_multiset(
            (1, 2)
        )
        assert rows(
            values.check_not_accepted_values(table, "n", [1, 7])
        ) == to_multiset(1)

    def test_distribution_reports_missing_and_unexpected_values(self, table):
        violations_df = values.check_value_distribution(
            table, "n", {1: (0.3, 1 / 3), 2: (0.5, 1), 7: (0.1, 1), 8: (0, 1)}
        )
        assert rows(violations_df) == to_multiset(
            (2, 1, 1 / 6), (5, 1, 1 / 6), (7, 0, 0.0)
        )


class TestGroups:
    def test_not_null_proportion_bounds_are_inclusive(self, table):
        assert not rows(groups.check_not_null_proportion(table, "n", 4 / 6, 4 / 6))
        assert rows(
            groups.check_not_null_proportion(table, "n", 0.5, group_by=["g"])
        ) == to_multiset(("c", 2, 0.0))

    def test_at_least_one(self, table):
        assert not rows(groups.check_at_least_one(table, "n"))
        assert rows(groups.check_at_least_one(table, "n", ["g"])) == to_multiset(
            ("c", 2)
        )
        assert rows(groups.check_at_least_one(table.limit(0), "n")) == to_multiset(0)

    def test_all_null_group_is_not_constant(self, table):
        assert rows(groups.check_not_constant(table, "n", ["g"])) == to_multiset(
            ("a", 1, 2)
        )

    def test_recency(self, spark):
        df = create_df(
            spark,
            "g string, t timestamp",
            ("on time", utc_datetime(2, 12)),
            ("morning", utc_datetime(2, 8)),
            ("never", None),
        )
        options = {"group_by": ["g"], "as_of": utc_datetime(3, 12)}
        assert rows(
            groups.check_recency(df, "t", "day", 1, **options), "g"
        ) == to_multiset("morning", "never")
        stale_by_date_df = groups.check_recency(
            df, "t", "day", 1, ignore_time_component=True, **options
        )
        assert rows(stale_by_date_df, "g") == to_multiset("never")

    def test_recency_treats_dates_as_midnight(self, spark):
        df = create_df(spark, "d date", (date(2024, 1, 2),))
        assert rows(
            groups.check_recency(df, "d", "day", 1, as_of=utc_datetime(3, 1))
        ) == to_multiset((utc_datetime(2), utc_datetime(2, 1)))
        assert not rows(
            groups.check_recency(
                df, "d", "day", 1, ignore_time_component=True, as_of=utc_datetime(3, 1)
            )
        )

    def test_recency_defaults_to_current_time(self, spark):
        df = create_df(spark, "t timestamp", (datetime.now(UTC) - timedelta(hours=2),))
        assert groups.check_recency(df, "t", "hour", 1).count() == 1
        assert groups.check_recency(df, "t", "hour", 3).count() == 0


class TestSequences:
    def test_reports_gaps_and_duplicates(self, spark):
        ids_df = create_bigint_df(spark, 3, 1, 2, 2, 2, None, 7, 2**63 - 1, 2**63 - 1)
        expected = to_multiset(
            (2, 2), (2, 2), (7, 3), (2**63 - 1, 7), (2**63 - 1, 2**63 - 1)
        )
        assert rows(sequences.check_sequential_values(ids_df, "n")) == expected

    def test_integer_fast_path_matches_general_path(self, spark):
        ids_df = spark.range(900).selectExpr(
            "nullif(id % 3, 0) as g", "pmod(hash(id), 200) - 50 as n"
        )
        expected_df = sequences.check_sequential_values(
            ids_df.withColumn("n", expr("double(n)")), "n", group_by=["g"]
        )
        assert rows(
            sequences.check_sequential_values(ids_df, "n", group_by=["g"])
        ) == rows(expected_df)

    def test_grouped_sequences_with_custom_interval(self, table):
        assert rows(
            sequences.check_sequential_values(table, "n", interval=3, group_by=["g"])
        ) == to_multiset(("a", 1, 1))

    def test_temporal_sequences_increment_by_datepart(self, spark):
        hours_df = create_df(
            spark,
            "t timestamp",
            (utc_datetime(1, 23),),
            (utc_datetime(2),),
            (utc_datetime(2, 2),),
        )
        assert rows(
            sequences.check_sequential_values(hours_df, "t", datepart="hour")
        ) == to_multiset((utc_datetime(2, 2), utc_datetime(2)))
        months_df = create_df(
            spark, "d date", *[(date(2024, month, 1),) for month in (1, 2, 3)]
        )
        assert not rows(
            sequences.check_sequential_values(months_df, "d", datepart="month")
        )

    @pytest.mark.parametrize(
        ("options", "found"),
        [
            ({}, ["unbounded", "overlapping", "empty"]),
            ({"zero_length_range_allowed": True}, ["unbounded", "overlapping"]),
            (
                {"gaps": "not_allowed"},
                ["unbounded", "overlapping", "empty", "before a gap"],
            ),
            ({"gaps": "required"}, ["unbounded", "overlapping", "empty", "touching"]),
        ],
    )
    def test_exclusive_ranges(self, spark, options, found):
        ranges = [
            ("unbounded", None, 0),
            ("touching", 0, 2),
            ("overlapping", 2, 5),
            ("before a gap", 4, 6),
        ]
        ranges_df = create_df(
            spark, "name string, lo int, hi int", *ranges, ("empty", 8, 8)
        )
        violations_df = sequences.check_exclusive_ranges(
            ranges_df, "lo", "hi", identify_by=["name"], **options
        )
        assert rows(violations_df, "name") == to_multiset(*found)


class TestVolume:
    def test_row_count(self, table):
        assert not rows(volume.check_row_count(table, 6, 6))
        assert rows(volume.check_row_count(table, max_rows=5)) == to_multiset(
            (6, None, 5)
        )

    def test_daily_volume(self, spark):
        counts = {1: 4, 2: 4, 3: 8, 4: 2, 5: 11, 7: 11}
        days_df = create_df(
            spark,
            "d date",
            *[(date(2024, 1, day),) for day, n in counts.items() for _ in range(n)]
        )
        expected_verdicts = [
            "no_baseline",
            "no_baseline",
            "ok",
            "low",
            "high",
            "missing",
            "ok",
        ]
        result_df = volume.validate_daily_volume(days_df, "d", baseline_days=2)
        assert rows(result_df, F.day("d"), "verdict") == to_multiset(
            *enumerate(expected_verdicts, start=1)
        )


class TestComparisons:
    def test_only_strict_metrics_detect_groups_missing_from_one_side(self, spark):
        a = create_bigint_df(spark, 1, 1, 1, 2, None)
        b = create_bigint_df(spark, 1, 3, None)
        equal_rowcount_df = comparisons.check_equal_rowcount(a, b, ["n"]).drop(
            "count_a", "count_b"
        )
        assert rows(equal_rowcount_df) == to_multiset(
            (1, 2, 2), (2, None, 1), (3, None, 1), (None, 0, 0)
        )
        fewer_rows_df = comparisons.check_fewer_rows_than(a, b, ["n"]).drop(
            "count_a", "count_b"
        )
        assert rows(fewer_rows_df) == to_multiset(
            (1, 2, 2), (2, 0, 1), (3, 0, 0), (None, 1, 1)
        )

    def test_equal_rowcount_without_grouping(self, table):
        assert rows(
            comparisons.check_equal_rowcount(table, table.limit(4))
        ) == to_multiset((6, 4, 2, 2))

    def test_cardinality(self, spark):
        a = create_bigint_df(spark, 1, 2, 2, 3)
        b = create_bigint_df(spark, 2, 1, column="m")
        violations_df = comparisons.check_cardinality_equality(a, "n", b, "m")
        assert rows(violations_df) == to_multiset(("a", 2, 2), ("b", 2, 1), ("a", 3, 1))

    def test_equality_ignores_duplicates_and_column_order(self, spark):
        a = create_df(spark, "k int, x double", (1, 0.1234), (1, 0.1234), (None, None))
        b = create_df(spark, "x double, k int", (0.1231, 1), (None, None))
        assert rows(comparisons.check_equality(a, b)) == to_multiset(
            ("a_minus_b", 1, 0.1234), ("b_minus_a", 1, 0.1231)
        )
        for options in (
            {"precision": 3},
            {"compare_columns": ["k"]},
            {"exclude_columns": ["X"]},
        ):
            assert not rows(comparisons.check_equality(a, b, **options))

    def test_equality_rejects_tables_with_different_columns(self, table):
        with pytest.raises(ValueError, match="only one table"):
            comparisons.check_equality(table, table.drop("n"))

    def test_missing_group_fails_reconciliation_even_with_zero_difference(self, table):
        target_df = table.where("g = 'a' or n = 2")
        result_df = reconcile(
            table, target_df, {"total": F.sum("n")}, ["g"], value_type="bigint"
        )
        assert rows(result_df, "g", "difference", "ok") == to_multiset(
            ("a", 0, True), ("b", -5, False), ("c", 0, False)
        )
