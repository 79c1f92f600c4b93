"""Report tests on a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_df, rows
from tillhouse.models.star import DerivedStar
from tillhouse.reports import dashboard, products
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

SUNDAY, MONDAY, TUESDAY = (date(2024, 1, day) for day in (7, 8, 9))


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema where customer 2's only order has no items, customer 404 is unknown and product 3 has no sales."""
    orders = [(1, 1, SUNDAY), (2, 1, SUNDAY), (3, 404, TUESDAY), (4, 2, TUESDAY)]
    order_items = [(1, 1, 2), (1, 2, 1), (2, 1, 1), (3, 2, 3)]
    silver = {
        CUSTOMERS: [{"customer_id": 1}, {"customer_id": 2}],
        PRODUCTS: [
            {"product_id": product_id, "brand": brand}
            for product_id, brand in ((1, "Tor"), (2, "Tor"), (3, None))
        ],
        ORDERS: [
            {"order_id": order_id, "customer_id": customer_id, "order_date": day}
            for order_id, customer_id, day in orders
        ],
        ORDER_ITEMS: [
            (item_id, *item, Decimal(10)) for item_id, item in enumerate(order_items)
        ],
    }
    return DerivedStar(lambda entity: create_df(spark, entity.schema, *silver[entity]))


def test_dashboard_kpis(star):
    assert rows(dashboard.total_sales(star.order_sales)) == to_multiset(70)
    assert rows(dashboard.total_orders(star.order_sales)) == to_multiset(3)
    assert rows(
        dashboard.total_customers(star.order_sales, star.dim_customer)
    ) == to_multiset((2, 1))


def test_days_without_sales_are_zero_filled(star):
    expected = to_multiset(
        (20240107, 3, 2, 1, 40), (20240108, 0, 0, 0, 0), (20240109, 1, 1, 1, 30)
    )
    assert rows(dashboard.daily_activity(star.order_sales, star.dim_date)) == expected


def test_weeks_start_on_monday(star):
    trend_df = dashboard.sales_trend(star.order_sales, star.dim_date, ["week"])
    assert rows(trend_df) == to_multiset(
        ("week", date(2024, 1, 1), 40, 2), ("week", MONDAY, 30, 1)
    )


def test_product_performance_counts_distinct_orders_per_brand(star):
    performance_df = products.product_performance(
        star.product_sales("product_id", "brand"), star.dim_product, by="brand"
    )
    assert rows(
        performance_df, "grain", "brand", "product_id", "units", "order_count"
    ) == to_multiset(
        ("product", "Tor", 1, 3, 2),
        ("product", "Tor", 2, 4, 2),
        ("product", None, 3, 0, 0),
        ("brand", "Tor", None, 7, 3),
        ("brand", None, None, 0, 0),
    )
