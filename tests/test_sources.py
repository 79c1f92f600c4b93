from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, length, substring

from tests.odd_shop import CSV_LINES
from tests.support import (
    utc_datetime,
    to_multiset,
    list_data_files,
    create_df,
    create_bronze_df,
    create_bigint_df,
    rows,
    session_settings,
    collect_tuples,
)
from tillhouse.jobs import ingestion
from tillhouse.quality.syncs import audit_syncs
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.sources import discovery, lake, product_feed
from tillhouse.sources.folder import read_table
from tillhouse.storage.lakehouse import QUARANTINE
from tillhouse.storage.tables import Table

FEED_SCHEMA = "case string, fetched_at timestamp, payload string"


class TestCsvFiles:
    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_invalid_lines_are_quarantined_with_reject_reason(
        self, spark, tmp_path, lakehouse, line_end
    ):
        (tmp_path / "csv").mkdir()
        (tmp_path / "csv/new.csv").write_bytes(
            line_end.join([",".join(CUSTOMERS.columns), *CSV_LINES]).encode()
        )
        accepted_df = ingestion.load_customers_csv(
            spark, str(tmp_path / "csv"), str(lakehouse.root)
        )
        assert rows(
            accepted_df, "customer_id", "last_name", "phone", "city", "country"
        ) == to_multiset(
            (1, 'O"Neil, Jr', None, None, " x "), (-(2**63), "\t", "1", "2", "3")
        )
        rejected_df = lakehouse.scan_table(QUARANTINE, "customer_lines")
        assert rows(
            rejected_df, substring("line", 1, 1), "reject_reason"
        ) == to_multiset(
            ("9", "invalid customer_id"),
            ("2", "invalid customer_id"),
            ("3", "bad quoting"),
            ("4", "missing first_name"),
            ("5", "invalid signup_date"),
            ("6", "invalid updated_at"),
            ("7", "wrong number of fields"),
            ("8", "wrong number of fields"),
        )
        assert set(rows(rejected_df, "file_name")) == {("new.csv",)}

    def test_skips_only_header_and_empty_lines_across_file_splits(
        self, spark, tmp_path, lakehouse
    ):
        (tmp_path / "csv").mkdir()
        (tmp_path / "csv/é 100%+.csv").write_text(
            "\n".join([" ", *["   ", "", "x"] * 50])
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
            ingestion.load_customers_csv(
                spark, str(tmp_path / "csv"), str(lakehouse.root)
            )
        rejected_df = lakehouse.scan_table(QUARANTINE, "customer_lines")
        assert rows(rejected_df, "file_name", "line") == to_multiset(
            *[("é 100%+.csv", "   "), ("é 100%+.csv", "x")] * 50
        )

    def test_validates_very_long_lines(self, spark, tmp_path):
        # Synthetic records: one with a million quotes in a name, and one with far too many fields.
        long_name_line = (
            '1,"'
            + '""' * 10**6
            + '",B,c@shop.example,,,,2024-01-01,2024-01-01 00:00:00'
        )
        (tmp_path / "huge.csv").write_text(
            "\n".join(["header", "2" + "," * 50_000, long_name_line])
        )
        accepted_df = ingestion.load_customers_csv(spark, str(tmp_path))
        assert rows(accepted_df, "customer_id", length("first_name")) == to_multiset(
            (1, 10**6)
        )


class TestProductFeed:
    def test_every_response_is_either_accepted_or_quarantined(
        self, spark, odd_data, lakehouse
    ):
        accepted_df = ingestion.load_product_feed(spark, odd_data, str(lakehouse.root))
        rejected_df = lakehouse.scan_table(QUARANTINE, "product_feed")
        feed_df = read_table(spark, odd_data, "product_feed")
        assert rows(accepted_df, "payload_id") + rows(
            rejected_df, "payload_id"
        ) == rows(feed_df, "payload_id")
        expected_reasons = to_multiset(
            "not a JSON object", "invalid id", "invalid title", "invalid price"
        )
        assert set(rows(rejected_df, "reject_reason")) == set(expected_reasons)

    def test_loads_responses_from_files(self, spark, tmp_path, folder):
        # Two synthetic responses; the second is truncated.
        (tmp_path / "feed.jsonl").write_text(
            '{"id": 7, "title": "cup", "price": 2.675}\n{"id": 8, "title"'
        )
        feed_df = product_feed.read_response_files(spark, str(tmp_path / "feed.jsonl"))
        accepted_df = product_feed.load_json(
            feed_df, Table(folder / "accepted"), Table(folder / "rejected")
        )
        assert rows(accepted_df, "product_id", "product_name", "price") == to_multiset(
            (7, "cup", Decimal("2.68"))
        )

    def test_duplicate_responses_in_file_get_unique_increasing_ids(
        self, spark, tmp_path
    ):
        lines = ["b", "", "", "", "a", "b"] * 5
        (tmp_path / "feed.jsonl").write_text("\n".join(lines))
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3"}):
            payloads = dict(
                collect_tuples(
                    product_feed.read_response_files(spark, str(tmp_path)).select(
                        "payload_id", "payload"
                    )
                )
            )
        assert [payloads[payload_id] for payload_id in sorted(payloads)] == lines

    def test_prices_are_rounded_from_exact_decimal_text(self, spark):
        expected_cents = {
            "1.00499999999999999999e0": 100,
            "1.004" + "9" * 39: 100,
            "1.005": 101,
            "1005e-3": 101,
        }
        expected_cents |= {
            "1e-999999999": 0,
            "1e999999999": None,
            "1e8": None,
            '"1.5"': None,
        }
        feed_df = create_df(
            spark,
            FEED_SCHEMA,
            *[
                (price, utc_datetime(1), f'{{"price": {price}}}')
                for price in expected_cents
            ],
        )
        assert rows(
            product_feed.parse_products(feed_df), "case", col("price") * 100
        ) == to_multiset(*expected_cents.items())

    def test_tolerates_malformed_optional_fields(self, spark):
        # Synthetic responses with duplicate keys and unexpected value types.
        expected_in_stock = {
            '{"available":false,"n":1,"n":2}': False,
            "5": True,
            '""': True,
            '[{"available":false}]': True,
        }
        feed_df = create_df(
            spark,
            FEED_SCHEMA,
            *[
                (
                    stock,
                    utc_datetime(1),
                    f'{{"id":1,"stock":{stock},"title":"t","price":1}}',
                )
                for stock in expected_in_stock
            ],
        )
        parsed_df = product_feed.parse_products(feed_df).where("reject_reason is null")
        assert rows(parsed_df, "case", "in_stock") == to_multiset(
            *expected_in_stock.items()
        )

        route = '{"origin":{"lat":1,"lon":2,"n":1,"n":2},"depot":{"name":"d","lat":3,"lon":"4"}}'
        assert rows(
            product_feed.shipping_routes(
                create_df(spark, FEED_SCHEMA, ("", utc_datetime(1), route))
            )
        ) == to_multiset(("d", 1, 2, 3, None))

    def test_refresh_from_feed_is_idempotent(self, spark, odd_data, lakehouse):
        first_run_rows = rows(
            ingestion.refresh_products_from_feed(
                spark, odd_data, str(lakehouse.root)
            ).drop("action")
        )
        second_run_df = ingestion.refresh_products_from_feed(
            spark, odd_data, str(lakehouse.root)
        )
        assert rows(second_run_df.drop("action")) == first_run_rows
        assert second_run_df.where("action = 'inserted'").isEmpty()


class TestDiscovery:
    @pytest.mark.parametrize(
        ("pattern", "matches"),
        [
            ("ORDERS%", True),
            ("orders_q_", True),
            ("order_", False),
            ("orders.q1", False),
            (r"order\__q1", False),
        ],
    )
    def test_like_pattern_matching(self, pattern, matches):
        assert discovery.matches_like_pattern("orders_q1", pattern) is matches

    def test_shards_are_found_by_schema_and_name(self, spark):
        for index, name in enumerate(
            ["till_a.sales_1", "till_b.sales_2", "till_b.sales_old", "office.sales_1"]
        ):
            spark.sql(f"create schema if not exists {name.partition('.')[0]}")
            create_bigint_df(spark, index).write.saveAsTable(name)
        union_df = discovery.union_by_pattern(spark, "TILL%", "Sales%", exclude="%old")
        assert rows(union_df) == to_multiset(
            ("till_a.sales_1", 0), ("till_b.sales_2", 1)
        )
        assert rows(
            discovery.union_by_prefix(spark, "till_b", "sales"), "n"
        ) == to_multiset(1, 2)
        with pytest.raises(ValueError, match="no tables"):
            discovery.union_by_prefix(spark, "till_b", "returns")


def test_reexporting_month_does_not_rewrite_other_partitions(spark, folder):
    order_items = [
        {"order_item_id": day, "_extracted_at": utc_datetime(day, month=month)}
        for day, month in ((31, 1), (1, 2), (2, 2))
    ]
    monthly_table = lake.monthly_lake(folder / "lake")
    assert lake.export_all(
        create_bronze_df(spark, ORDER_ITEMS, *order_items[:2]), monthly_table
    ) == [date(2024, 1, 1), date(2024, 2, 1)]
    january_files = list_data_files(monthly_table.path / "landing_month=2024-01-01")
    lake.export_months(
        create_bronze_df(spark, ORDER_ITEMS, *order_items),
        monthly_table,
        [date(2024, 2, 1)],
    )
    assert rows(monthly_table.read(), "order_item_id") == to_multiset(31, 1, 2)
    assert (
        list_data_files(monthly_table.path / "landing_month=2024-01-01")
        == january_files
    )


def test_sync_metadata_is_readable_iff_changes_is_array(spark):
    expected_counts = {
        '[{"f":1,"f":2}]': (1, 0),
        "[null]": (1, 0),
        "[]": (0, 0),
        '"[]"': (0, 1),
        "{}": (0, 1),
        '""': (0, 1),
    }
    schema = "table_name string, _meta string, _raw_id string, _extracted_at timestamp"
    audit_df = audit_syncs(
        create_df(
            spark,
            schema,
            *[
                (changes, f'{{"changes":{changes}}}', changes, utc_datetime(1))
                for changes in expected_counts
            ],
        )
    )
    assert rows(
        audit_df, "table_name", "changed_rows", "unreadable_rows"
    ) == to_multiset(*[(k, *v) for k, v in expected_counts.items()])
