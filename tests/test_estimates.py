"""Test that sketch-based estimates stay within their error bounds of exact, brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.support import (
    utc_datetime,
    to_multiset,
    create_df,
    rows,
    run_sql,
    collect_tuples,
)
from tillhouse.jobs import audits, reports
from tillhouse.jobs.plain_sql import load_reference_sql
from tillhouse.reports.estimates import approx_line_amount_quantiles
from tillhouse.shop import ENTITIES, ORDER_ITEMS, ORDERS


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_column_profile(spark, any_data):
    expected = {}
    for table_name in (f"raw_{entity.name}" for entity in ENTITIES):
        for column, values in (
            run_sql(any_data, f"from {table_name}").to_pydict().items()
        ):
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            expected[table_name, column] = (
                len(values),
                values.count(None),
                blank_count,
                approx_estimate(len(set(values) - {None})),
            )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(audits.approx_column_profile(spark, any_data))
    } == expected


def test_dashboard_counts(spark, any_data):
    fact = run_sql(any_data, load_reference_sql()["fact_sales"]).select(
        ["date_key", "order_id", "customer_key", "product_key"]
    )
    lines_by_period = defaultdict(list)
    for date_key, *keys in collect_tuples(fact.drop_null()):
        year, month = divmod(date_key // 100, 100)
        for period in (
            ("month", year, month),
            ("year", year, None),
            ("all", None, None),
        ):
            lines_by_period[period].append(keys)
    expected = {
        period: (
            len(lines),
            *[approx_estimate(len(set(column))) for column in zip(*lines, strict=True)],
        )
        for period, lines in lines_by_period.items()
    }
    assert {
        row[:3]: row[3:]
        for row in collect_tuples(reports.approx_dashboard_counts(spark, any_data))
    } == expected


def test_line_amount_quantiles(spark, any_data):
    monthly_amounts_sql = """
        select date_trunc('month', order_date)::date, list_sort(list(quantity * unit_price::decimal(21, 2)))
        from src_order_items join src_orders using (order_id) group by 1
    """
    amounts_by_month = dict(collect_tuples(run_sql(any_data, monthly_amounts_sql)))
    estimates = collect_tuples(reports.approx_line_amount_quantiles(spark, any_data))
    assert len(estimates) == len(amounts_by_month)
    for month, line_count, min_amount, *quantiles, max_amount in estimates:
        amounts = amounts_by_month[month]
        assert (line_count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert amount in amounts
            assert bisect_left(amounts, amount) / line_count <= probability + 0.001
            assert bisect_right(amounts, amount) / line_count >= probability - 0.001


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    order_items_df = create_df(
        spark, ORDER_ITEMS.schema, (1, 1, 1, 2_000_000_001, Decimal("99999999.99"))
    )
    quantiles_df = approx_line_amount_quantiles(
        order_items_df,
        create_df(spark, ORDERS.schema, {"order_id": 1, "order_date": utc_datetime(1)}),
    )
    assert rows(quantiles_df) == to_multiset(
        (utc_datetime(1).date(), 1, *[Decimal("200000000079999999.99")] * 5)
    )
