from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc

from tests.support import (
    utc_datetime,
    to_multiset,
    create_df,
    create_bigint_df,
    rows,
    collect_tuples,
)
from tillhouse.operators import dedup, projection, reshape, series, summaries
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keysets import KeySet
from tillhouse.operators.literals import literal_table
from tillhouse.operators.unions import union_relations


@pytest.fixture(scope="module")
def sales(spark):
    records = [
        ("north", "tea", 2),
        ("north", "tea", 2),
        ("north", "Kid's cup", 5),
        ("south", "tea", 1),
    ]
    return create_df(
        spark, "shop string, item string, units int", *records, (None, None, 9)
    )


class TestDeduplication:
    def test_keeps_first_row_per_key_including_nulls(self, sales):
        deduplicated_df = dedup.deduplicate(sales, ["shop"], [desc("units")])
        assert rows(deduplicated_df) == to_multiset(
            ("north", "Kid's cup", 5), ("south", "tea", 1), (None, None, 9)
        )

    def test_compares_version_columns_in_order_with_nulls_lowest(self, spark):
        versions_df = create_df(
            spark,
            "k int, a int, b int",
            (1, None, 9),
            (1, 2, 1),
            (1, 2, 3),
            (2, None, 0),
            (None, 5, 5),
        )
        assert rows(
            dedup.latest_per_key(versions_df, ["k"], ["a", "b"])
        ) == to_multiset((1, 2, 3), (2, None, 0))

    @pytest.mark.parametrize("partitions", [1, 3])
    def test_deduplicate_by_key_is_independent_of_partitioning(self, sales, partitions):
        deduplicated_df = dedup.deduplicate_by_key(
            sales.repartition(partitions), ["shop"]
        )
        assert rows(deduplicated_df) == to_multiset(
            ("north", "tea", 2), ("south", "tea", 1), (None, None, 9)
        )


class TestProjection:
    def test_star_matches_columns_case_insensitively(self, sales):
        selected_df = projection.star(
            sales,
            ["UNITS", "absent"],
            prefix="a_",
            suffix="_z",
            rename={"Item": "what"},
        )
        assert selected_df.columns == ["a_shop_z", "what"]

    def test_empty_strings_become_null_in_string_columns_only(self, spark):
        df = create_df(
            spark,
            "`a.b` string, c string, d array<string>",
            ("", "", None),
            (" ", "x", None),
        )
        assert rows(projection.empty_strings_to_null(df)) == to_multiset(
            (None, None, None), (" ", "x", None)
        )
        assert rows(projection.empty_strings_to_null(df, ["C"])) == to_multiset(
            ("", None, None), (" ", "x", None)
        )

    def test_conform_types_keeps_only_declared_columns(self, sales):
        conformed_df = projection.conform_types(
            sales, {"units": "decimal(3,1)", "shop": "string"}
        )
        assert conformed_df.dtypes == [("units", "decimal(3,1)"), ("shop", "string")]


class TestPivot:
    def test_counts_rows_and_fills_empty_cells_with_zero(self, sales):
        wide_df = reshape.pivot(
            sales, ["shop"], "item", ["tea", "Kid's cup"], suffix=" n", slug_names=True
        )
        assert wide_df.columns == ["shop", "tea_n", "kids_cup_n"]
        assert rows(wide_df) == to_multiset(
            ("north", 2, 1), ("south", 1, 0), (None, 0, 0)
        )

    @pytest.mark.parametrize(
        ("options", "cell"),
        [
            ({"cmp": ">"}, 2),
            ({"agg": "count"}, 5),
            ({"agg": "count", "else_value": None}, 2),
            ({"agg": "count", "else_value": None, "distinct": True}, 1),
            ({"agg": "max", "then_value": "yes", "else_value": "no"}, "yes"),
        ],
    )
    def test_options(self, sales, options, cell):
        assert rows(reshape.pivot(sales, [], "units", [2], **options)) == to_multiset(
            cell
        )

    def test_get_pivot_values_has_no_cardinality_limit(self, spark, sales):
        assert reshape.get_pivot_values(sales, "item") == ["Kid's cup", "tea"]
        assert reshape.get_pivot_values(spark.range(10_001), "id") == list(
            range(10_001)
        )

    def test_long_to_wide_creates_one_column_per_name(self, spark):
        long_df = create_df(
            spark,
            "g int, name string, v int",
            (1, "b", 2),
            (1, "a.x", 3),
            (None, "b", 4),
        )
        wide_df = reshape.long_to_wide(long_df, ["g"], "name", "v")
        assert (wide_df.columns, rows(wide_df)) == (
            ["g", "a.x", "b"],
            to_multiset((1, 3, 2), (None, 0, 4)),
        )

    def test_unpivot_keeps_nulls(self, spark):
        wide_df = create_df(
            spark, "id int, gone int, flag boolean, note string", (1, 0, True, None)
        )
        long_df = reshape.unpivot(
            wide_df, exclude=["id"], remove=["GONE"], field_name="f", value_name="v"
        )
        assert rows(long_df, "id", "f", "v") == to_multiset(
            (1, "flag", "true"), (1, "note", None)
        )


class TestSeries:
    def test_generate_series_starts_at_one(self, spark):
        assert rows(series.generate_series(spark, 3)) == to_multiset(1, 2, 3)
        with pytest.raises(ValueError):
            series.generate_series(spark, 0)

    @pytest.mark.parametrize(
        ("datepart", "start", "end", "expected"),
        [
            (
                "day",
                date(2024, 2, 28),
                date(2024, 3, 1),
                [date(2024, 2, 28), date(2024, 2, 29)],
            ),
            ("week", date(2024, 1, 7), date(2024, 1, 8), [date(2024, 1, 7)]),
            (
                "month",
                date(2024, 1, 31),
                date(2024, 3, 1),
                [date(2024, 1, 31), date(2024, 2, 29)],
            ),
            ("year", date(2023, 12, 31), date(2024, 1, 1), [date(2023, 12, 31)]),
            (
                "hour",
                utc_datetime(1, 23),
                utc_datetime(2, 1),
                [utc_datetime(1, 23), utc_datetime(2)],
            ),
        ],
    )
    def test_date_spine_excludes_end_period(
        self, spark, datepart, start, end, expected
    ):
        assert rows(
            series.date_spine(spark, datepart, start, end), f"date_{datepart}"
        ) == to_multiset(*expected)

    @pytest.mark.parametrize("datepart", ["month", "fortnight"])
    def test_date_spine_rejects_empty_range_or_unknown_datepart(self, spark, datepart):
        with pytest.raises(ValueError):
            series.date_spine(spark, datepart, date(2024, 1, 1), date(2024, 1, 31))

    def test_expand_rows_handles_counts_below_and_above_chunk_size(self, spark):
        expanded_df = series.expand_rows(
            create_bigint_df(spark, None, -1, 0, 1, 4, 5, 9, 9), "n", chunk=4
        )
        assert rows(expanded_df) == to_multiset(
            *[(n, i + 1) for n in (1, 4, 5, 9, 9) for i in range(n)]
        )


class TestSummaries:
    def test_column_values_are_sorted_by_count_with_nulls_last_on_ties(self, sales):
        assert collect_tuples(summaries.column_values(sales, "item")) == [
            ("tea", 3),
            ("Kid's cup", 1),
            (None, 1),
        ]

    def test_column_values_can_be_filtered_sorted_and_limited(self, sales):
        values_df = summaries.column_values(
            sales,
            "item",
            "sum(units)",
            ascending=True,
            max_records=1,
            where="units > 1",
        )
        assert collect_tuples(values_df) == [("tea", 2)]

    @pytest.mark.parametrize("data_type", ["int", "double", "decimal(9,3)"])
    def test_histogram_includes_underflow_and_overflow_buckets(self, sales, data_type):
        histogram_df = summaries.bucket_histogram(
            sales, col("units").cast(data_type), 2, 8, 2
        )
        assert rows(histogram_df) == to_multiset((0, 1), (1, 2), (2, 1), (3, 1))


class TestUnion:
    @pytest.fixture
    def relations(self, spark):
        return {
            "old": create_df(spark, "id int, size string", (1, "large"), (2, "small")),
            "new": create_df(spark, "SIZE int, id int, colour string", (40, 3, "red")),
        }

    def test_columns_match_by_name_and_keep_their_first_type(self, relations):
        union_df = union_relations(relations)
        assert union_df.columns == ["source_relation", "id", "size", "colour"]
        assert rows(union_df) == to_multiset(
            ("old", 1, "large", None),
            ("old", 2, "small", None),
            ("new", 3, "40", "red"),
        )

    def test_filter_can_reference_excluded_columns(self, relations):
        union_df = union_relations(
            relations, include=["Size"], source_column_name=None, where="id > 1"
        )
        assert rows(union_df) == to_multiset("small", "40")

    def test_types_can_be_overridden(self, relations):
        assert rows(
            union_relations(relations, column_override={"ID": "string"}), "id"
        ) == to_multiset("1", "2", "3")

    @pytest.mark.parametrize(
        "options", [{"include": ["id"], "exclude": ["size"]}, {"include": ["absent"]}]
    )
    def test_rejects_invalid_column_selections(self, relations, options):
        with pytest.raises(ValueError):
            union_relations(relations, **options)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, sales, how):
    shops_df = create_df(
        spark, "shop string, staff int", ("north", 3), ("east", 1), (None, 0)
    )
    assert rows(lookup_join(sales, shops_df, "shop", how)) == rows(
        sales.join(shops_df, "shop", how)
    )


@pytest.mark.parametrize("broadcast_limit", [100, 4, 1])
def test_key_set_filter_is_exact_regardless_of_broadcast_limit(spark, broadcast_limit):
    included_keys = [-(2**63), -1, 1, 2, 3, 300, 2**40]
    key_set = KeySet(
        "n",
        create_bigint_df(spark, None, *included_keys[:4]),
        create_bigint_df(spark, *included_keys[3:]),
        broadcast_limit=broadcast_limit,
    )
    assert rows(
        key_set.filter(
            create_bigint_df(spark, None, 0, 2, 4, 299, 2**40 + 1, *included_keys)
        )
    ) == to_multiset(2, *included_keys)


def test_literal_table_preserves_schema_even_when_empty(spark):
    schema = "a string, b decimal(5,2)"
    assert rows(literal_table(spark, [("x", 1), (None, None)], schema)) == to_multiset(
        ("x", Decimal(1)), (None, None)
    )
    assert literal_table(spark, [], schema).dtypes == [
        ("a", "string"),
        ("b", "decimal(5,2)"),
    ]
