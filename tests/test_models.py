from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import date_diff, lit

from tests.support import (
    assert_matches_sql,
    utc_datetime,
    to_multiset,
    create_df,
    create_bronze_df,
    rows,
)
from tillhouse.jobs import ingestion, layers, reports
from tillhouse.jobs.plain_sql import load_reference_sql
from tillhouse.models import gold, settlement, silver
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.folder import read_table


class TestSilver:
    def test_deduplication_orders_by_updated_at_then_extracted_at_then_raw_id(
        self, spark
    ):
        def make_order(order_id, status, updated_at, extracted_at):
            timestamps = {"updated_at": updated_at, "_extracted_at": extracted_at}
            return {
                "order_id": order_id,
                "status": status,
                "_raw_id": status,
                **timestamps,
            }

        bronze_df = create_bronze_df(
            spark,
            ORDERS,
            *[
                make_order(1, "newer", utc_datetime(2), utc_datetime(3)),
                make_order(1, "older but late", utc_datetime(1), utc_datetime(9)),
            ],
            *[
                make_order(2, "dated", utc_datetime(1), utc_datetime(2)),
                make_order(2, "undated", None, utc_datetime(9)),
            ],
            *[
                make_order(3, "again", utc_datetime(1), utc_datetime(3)),
                make_order(3, "first", utc_datetime(1), utc_datetime(2)),
            ],
            *[
                make_order(4, "b", utc_datetime(1), utc_datetime(2)),
                make_order(4, "a", utc_datetime(1), utc_datetime(2)),
            ],
            make_order(None, "no key", utc_datetime(1), utc_datetime(1)),
        )
        expected = to_multiset((1, "NEWER"), (2, "DATED"), (3, "AGAIN"), (4, "B"))
        assert rows(silver.stg_orders(bronze_df), "order_id", "status") == expected

    def test_drops_undeclared_bronze_columns(self, spark):
        bronze_df = create_bronze_df(spark, CUSTOMERS, {"customer_id": 1}).withColumn(
            "fax", lit("1")
        )
        assert silver.stg_customers(bronze_df).dtypes == list(CUSTOMERS.columns.items())

    def test_half_cents_round_away_from_zero(self, spark):
        products = [
            {"product_id": n, "price": Decimal(price)}
            for n, price in enumerate(["0.125", "-0.125", "0.1249"])
        ]
        staged_df = silver.stg_products(create_bronze_df(spark, PRODUCTS, *products))
        assert rows(staged_df, "price") == to_multiset(
            Decimal("0.13"), Decimal("-0.13"), Decimal("0.12")
        )

    @pytest.mark.parametrize(
        "too_large", [{"unit_price": Decimal("99999999.995")}, {"quantity": 2**31}]
    )
    def test_overflow_raises_unless_record_is_superseded(self, spark, too_large):
        invalid_record = {"order_item_id": 1, **too_large}
        corrected_record = {"order_item_id": 1, "_extracted_at": utc_datetime(2)}
        with pytest.raises(PySparkException, match="OUT_OF_RANGE|OVERFLOW"):
            silver.stg_order_items(
                create_bronze_df(spark, ORDER_ITEMS, invalid_record)
            ).collect()
        corrected_df = silver.stg_order_items(
            create_bronze_df(spark, ORDER_ITEMS, invalid_record, corrected_record)
        )
        assert rows(corrected_df) == to_multiset((1, None, None, None, None))


class TestGold:
    def test_dim_date_fills_missing_dates(self, spark):
        orders_df = create_df(
            spark, "order_date date", (date(2024, 3, 1),), (None,), (date(2024, 2, 28),)
        )
        assert rows(gold.dim_date(orders_df), "date_key") == to_multiset(
            20240228, 20240229, 20240301
        )

    def test_payment_join_does_not_duplicate_or_drop_line_items(self, spark):
        items_df = create_df(
            spark,
            ORDER_ITEMS.schema,
            *[(item_id, item_id, 1, 3, Decimal("1.50")) for item_id in (1, 2, 3)],
        )
        orders_df = create_df(
            spark, ORDERS.schema, {"order_id": 1}, {"order_id": 2}, {"order_id": 4}
        )
        payment_schema = "order_id bigint, payment_method string, payment_status string"
        payments_df = create_df(
            spark,
            payment_schema,
            (1, "CARD", "REFUNDED"),
            (1, "PAYPAL", "PAID"),
            (1, None, None),
        )
        fact_df = gold.fact_sales(items_df, orders_df, payments_df)
        expected = to_multiset(
            (1, Decimal("4.50"), "PAYPAL", "REFUNDED"), (2, Decimal("4.50"), None, None)
        )
        assert (
            rows(
                fact_df,
                "order_item_id",
                "line_amount",
                "payment_method",
                "payment_status",
            )
            == expected
        )

    def test_sums_max_line_amounts_without_precision_loss(self, spark):
        quantity = 2**31 - 1
        price = Decimal("99999999.99")
        items_df = create_df(
            spark,
            ORDER_ITEMS.schema,
            *[(item_id, 1, 1, quantity, price) for item_id in range(3)],
        )
        sales_df = gold.order_sales(
            items_df, create_df(spark, ORDERS.schema, {"order_id": 1})
        )
        assert rows(sales_df, "units", "sales_amount") == to_multiset(
            (3 * quantity, 3 * quantity * price)
        )


class TestReportsOnStoredGold:
    @pytest.fixture(scope="class")
    @classmethod
    def root(cls, spark, odd_data, tmp_path_factory):
        root = str(tmp_path_factory.mktemp("lakehouse"))
        layers.silver_build(spark, odd_data, root)
        layers.gold_build(spark, "no data folder is needed", root)
        return root

    @pytest.mark.parametrize(
        "report",
        [
            reports.dashboard_kpis,
            reports.sales_trend,
            reports.monthly_category_sales,
            reports.product_performance,
            reports.top_products_by_category,
            reports.sales_by_geography,
            reports.sales_by_payment,
            reports.customer_cohorts,
        ],
    )
    def test_report_matches_reference_sql(self, spark, odd_data, root, report):
        assert_matches_sql(
            report(spark, "no data folder is needed", root),
            odd_data,
            load_reference_sql()[report.__name__],
        )


class TestSettlement:
    def test_creates_one_payment_per_order_for_recalculated_total(
        self, spark, medium_data
    ):
        payments_df = ingestion.price_and_settle_orders(spark, medium_data)
        assert_matches_sql(
            payments_df.drop("payment_method", "payment_date"),
            medium_data,
            load_reference_sql()["settled_orders"],
        )
        joined_df = payments_df.join(
            read_table(spark, medium_data, "src_orders"), "order_id"
        )
        assert set(rows(joined_df, date_diff("payment_date", "order_date"))) == set(
            to_multiset(0, 1, 2)
        )
        assert set(rows(payments_df, "payment_method")) == set(
            to_multiset("card", "paypal", "bank_transfer", "cash")
        )

    def test_preserves_unmatched_product_prices_and_empty_order_totals(self, spark):
        line_items = [
            (1, 1, 1, 2, Decimal(9)),
            (2, 1, 1, -1, Decimal(5)),
            (3, 1, 404, 1, Decimal(7)),
        ]
        items_df = create_df(
            spark, ORDER_ITEMS.schema, *line_items, (4, 404, 1, 1, Decimal(1))
        )
        products_df = create_df(
            spark, PRODUCTS.schema, {"product_id": 1, "price": Decimal(5)}
        )
        orders_df = create_df(
            spark,
            ORDERS.schema,
            *[
                {"order_id": order_id, "total_amount": Decimal(3)}
                for order_id in (1, 2)
            ],
        )
        totals_df = settlement.recalculate_order_totals(
            orders_df, settlement.price_line_items(items_df, products_df)
        )
        assert rows(
            totals_df, "order_id", "total_amount", "repriced_lines"
        ) == to_multiset((1, 12, 1), (2, 3, 0))

    def test_order_total_overflow_raises(self, spark, odd_data):
        with pytest.raises(PySparkException, match="OUT_OF_RANGE"):
            ingestion.price_and_settle_orders(spark, odd_data)

    def test_payment_method_and_lag_can_be_overridden(self, spark):
        orders_df = create_df(
            spark, ORDERS.schema, {"order_id": 1, "order_date": date(2024, 2, 28)}
        )
        payments_df = settlement.derive_payments(
            orders_df, method=lit("cash"), lag_days=lit(2)
        )
        assert rows(payments_df, "payment_method", "payment_date") == to_multiset(
            ("cash", date(2024, 3, 1))
        )
