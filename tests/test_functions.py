import math
from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import array, parse_json

from tests.support import utc_datetime, evaluate, session_settings
from tillhouse.functions import dates, strict_json, text
from tillhouse.functions.arithmetic import (
    exact_bucket,
    safe_add,
    safe_divide,
    safe_subtract,
)
from tillhouse.functions.geo import haversine_distance
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.urls import url_host, url_parameter, url_path


def assert_evaluates_to(spark, expression, schema, cases: dict):
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, *cases), strict=True))
        == cases
    )


def md5_hex(value: str) -> str:
    return md5(value.encode()).hexdigest()


def test_surrogate_key_hashes_fields_as_strings(spark):
    key = surrogate_key("id", "name", "day")
    cases = {(7, " Zoë", date(2024, 2, 29)): md5_hex("7- Zoë-2024-02-29")}
    assert_evaluates_to(spark, key, "id bigint, name string, day date", cases)


def test_only_legacy_keys_treat_null_as_empty_string(spark):
    assert_evaluates_to(
        spark,
        surrogate_key("s"),
        "s string",
        {None: "f14cc5cdce0420f4a5a6b6d9d7b85f39", "": md5_hex("")},
    )
    assert_evaluates_to(
        spark,
        surrogate_key("s", nulls_as_empty=True),
        "s string",
        {None: md5_hex(""), "": md5_hex("")},
    )


def test_surrogate_key_requires_at_least_one_field():
    with pytest.raises(ValueError):
        surrogate_key()


def test_safe_arithmetic(spark):
    schema = "a int, b int, c int"
    records = [(8, 2, 1), (8, None, 1), (None, 0, 5), (3, 0, None), (None, None, None)]
    assert evaluate(spark, safe_add("a", "b", "c"), schema, *records) == [
        11,
        9,
        5,
        3,
        0,
    ]
    assert evaluate(spark, safe_subtract("a", "b", "c"), schema, *records) == [
        5,
        7,
        -5,
        3,
        0,
    ]
    assert evaluate(spark, safe_divide("a", "b"), schema, *records) == [
        4,
        None,
        None,
        None,
        None,
    ]


def test_exact_bucket_assigns_boundary_values_to_upper_bucket(spark):
    bucket = exact_bucket("v", Decimal("0.1"), Decimal("1.1"), 10, scale=10)
    cases = {
        "-1e20": 0,
        "0.0999999999": 0,
        "0.1": 1,
        "0.2999999999": 2,
        "0.3": 3,
        "1.1": 11,
        "1e20": 11,
    }
    assert_evaluates_to(
        spark,
        bucket,
        "v decimal(38,10)",
        {None: None} | {Decimal(value): n for value, n in cases.items()},
    )


def test_trimming_removes_only_spaces_and_case_follows_unicode(spark):
    assert_evaluates_to(
        spark,
        text.trim_upper("s"),
        "s string",
        {" é\t ": "É\t", "\u00a0a": "\u00a0A", "ß": "SS", None: None},
    )
    assert_evaluates_to(
        spark,
        text.trim_lower("s"),
        "s string",
        {" ŁÓDŹ ": "łódź", "ΟΔΟΣ": "οδος", "  ": ""},
    )


def test_title_case_splits_words_only_on_spaces(spark):
    cases = {
        " new  YORK ": "New  York",
        "saint-étienne d'or": "Saint-étienne D'or",
        "a\tb": "A\tb",
        "3D": "3d",
    }
    assert_evaluates_to(spark, text.trim_title("s"), "s string", cases)


def test_normalizes_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.normalize_whitespace("s"),
        "s string",
        {"\t pet\u00a0 care\u00a0": "pet care", "\t": ""},
    )


def test_slugs(spark):
    assert_evaluates_to(
        spark,
        text.slugify("s"),
        "s string",
        {"Kids' - Toys": "kids_toys", "茶": "", "3D_x": "3d_x"},
    )
    assert [text.safe_identifier(name) for name in ("Kids' - Toys", "3D", "")] == [
        "kids_toys",
        "_3d",
        "",
    ]


def test_date_keys_round_trip(spark):
    days = [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31), None]
    assert evaluate(spark, dates.date_key("d"), "d date", *days) == [
        10101,
        20240229,
        99991231,
        None,
    ]
    assert (
        evaluate(spark, dates.date_from_key(dates.date_key("d")), "d date", *days)
        == days
    )


def test_utc_functions_ignore_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        day_cases = {
            utc_datetime(1): date(2024, 1, 1),
            before_epoch: date(1969, 12, 31),
        }
        assert_evaluates_to(spark, dates.utc_day("t"), "t timestamp", day_cases)
        assert_evaluates_to(
            spark,
            dates.utc_month("t"),
            "t timestamp",
            {utc_datetime(1, month=3): date(2024, 3, 1)},
        )
        assert_evaluates_to(
            spark,
            dates.utc_hour("t"),
            "t timestamp",
            {utc_datetime(1, 5).replace(minute=59): utc_datetime(1, 5)},
        )
        assert_evaluates_to(
            spark,
            dates.utc_midnight("d"),
            "d date",
            {date(2024, 1, 2): utc_datetime(2)},
        )
        assert_evaluates_to(
            spark,
            dates.utc_add("day", 5, "t"),
            "t timestamp",
            {utc_datetime(8, month=3): utc_datetime(13, month=3)},
        )
        assert_evaluates_to(
            spark,
            dates.utc_add("quarter", 1, "t"),
            "t timestamp",
            {utc_datetime(31, 1): utc_datetime(30, 1, month=4)},
        )
        # 02:00 on this date falls in the session time zone's daylight saving gap.
        assert_evaluates_to(
            spark,
            dates.utc_add("hour", 2, "t"),
            "t timestamp",
            {utc_datetime(10, month=3): utc_datetime(10, 2, month=3)},
        )


def test_haversine_distance(spark):
    schema = "a double, b double, c double, d double"
    quarter_circumference = 3961 * math.pi / 2
    records = [
        (0.0, 0.0, 90.0, 0.0),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, 179.5, 0.0, -179.5),
    ]
    expected_miles = [
        quarter_circumference,
        2 * quarter_circumference,
        quarter_circumference / 90,
    ]
    assert evaluate(
        spark, haversine_distance(*"abcd"), schema, *records
    ) == pytest.approx(expected_miles)
    assert evaluate(
        spark, haversine_distance(*"abcd", unit="km"), schema, records[0]
    ) == [quarter_circumference * 1.60934]
    assert_evaluates_to(
        spark,
        haversine_distance(*"abcd"),
        schema,
        {(1.5, 2.5, 1.5, 2.5): 0, (1.0, None, 2.0, 3.0): None},
    )
    with pytest.raises(ValueError):
        haversine_distance(*"abcd", unit="leagues")


@pytest.mark.parametrize(
    ("link", "host", "path", "ref"),
    [
        ("https://a.example:81/x/y/?ref=m&z=1", "a.example:81", "x/y/", "m"),
        ("a.example?xref=1#top", "a.example", "", "1#top"),
        ("http://a.example", "a.example", "a.example", None),
        ("a.example?to=http://b.example/p?ref=", "a.example", "p", None),
        ("android-app://a.example/p#q", "a.example", "/a.example/p#q", None),
        ("HTTPS://a.example/ref=1ref=2\n", "HTTPS:", "/a.example/ref=1ref=2\n", "1"),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_extracts_url_components(spark, link, host, path, ref):
    components = array(url_host("u"), url_path("u"), url_parameter("u", "ref"))
    assert evaluate(spark, components, "u string", link) == [[host, path, ref]]


def test_parses_only_a_single_complete_json_object(spark):
    # These documents are synthetic and deliberately malformed.
    malformed = [
        None,
        "",
        "null",
        "1",
        '{"a":1',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
    ]
    with_trailing_data = [
        '{"a":1}' + suffix
        for suffix in (
            "x",
            "}",
            "]",
            '{"a":2}',
            ',{"a":2}',
            ',"b":2',
            ',{"_checksum":0}]',
        )
    ]
    valid = ["{}", ' {"b":[{"c":"}"}],\n"a":1} ', '{"a":1,"_checksum":"text"}']
    cases = dict.fromkeys(malformed + with_trailing_data, False) | dict.fromkeys(
        valid, True
    )
    assert_evaluates_to(
        spark, strict_json.parse_object("s", "a variant").isNotNull(), "s string", cases
    )


def test_json_accessors_return_null_on_type_mismatch(spark):
    value = parse_json("s")
    assert_evaluates_to(
        spark,
        strict_json.as_string(value),
        "s string",
        {'"\\u00e9"': "é", "1": None, "null": None},
    )
    assert_evaluates_to(
        spark,
        strict_json.as_integer(value),
        "s string",
        {"-7": -7, "7.5": None, '"7"': None, "9" * 19: None},
    )
    assert_evaluates_to(
        spark,
        strict_json.as_boolean(value),
        "s string",
        {"false": False, '"false"': None, "0": None},
    )
    decimal_cases = {
        "1.005": Decimal("1.01"),
        "2e1": Decimal(20),
        "100": None,
        '"1"': None,
    }
    assert_evaluates_to(
        spark, strict_json.as_number(value, "decimal(4,2)"), "s string", decimal_cases
    )
