"""Evaluate ML models on held-out data and check their handling of edge cases and degenerate input."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import to_multiset, create_df, rows, run_sql, collect_tuples
from tillhouse.jobs import reports
from tillhouse.reports import categories, forecast, segments
from tillhouse.shop import PRODUCTS

DAILY_SALES_SQL = """
    select day::date, coalesce(sum(quantity * unit_price::decimal(21, 2)), 0)
    from (select unnest(generate_series(min(order_date), max(order_date), interval 1 day)) as day from src_orders)
    left join (from src_orders join src_order_items using (order_id)) on order_date = day
    group by 1 order by 1
"""
CUSTOMER_RFM_SQL = """
    select customer_id, (select max(order_date) from src_orders) - max(order_date), count(*), sum(total_amount)
    from src_orders group by 1
"""


class TestForecast:
    @staticmethod
    def series(spark, sales):
        daily_sales = [
            (date(2024, 1, 1) + timedelta(n), Decimal(amount))
            for n, amount in enumerate(sales)
        ]
        return create_df(
            spark, "order_date date, actual_sales decimal(38,2)", *daily_sales
        )

    @pytest.mark.parametrize("data", ["medium_data", "odd_data"])
    def test_matches_least_squares_with_four_week_holdout(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        daily_sales = collect_tuples(run_sql(data_dir, DAILY_SALES_SQL))
        design_matrix = np.array(
            [[n, *np.eye(7)[day.weekday()]] for n, (day, _) in enumerate(daily_sales)]
        )
        weights, *_ = np.linalg.lstsq(
            design_matrix[:-28], [float(sales) for _, sales in daily_sales[:-28]]
        )
        result = sorted(collect_tuples(reports.sales_forecast(spark, data_dir)))
        assert [row[:2] for row in result] == daily_sales[-28:]
        assert [row[2] for row in result] == pytest.approx(
            np.maximum(design_matrix[-28:] @ weights, 0)
        )

    def test_clips_negative_predictions_and_ignores_holdout_values(self, spark):
        forecast_df = forecast.backtest(
            self.series(spark, [*range(30, 2, -1), *[10**9] * 28])
        )
        assert [row[2] for row in sorted(collect_tuples(forecast_df))] == pytest.approx(
            [2, 1, *[0] * 26], abs=1e-6
        )

    def test_insufficient_history_returns_empty_forecast(self, spark, empty_data):
        assert forecast.backtest(self.series(spark, [1] * 55)).isEmpty()
        assert reports.sales_forecast(spark, empty_data).isEmpty()


class TestCategories:
    def test_held_out_accuracy(self, spark, large_data):
        held_out = collect_tuples(
            reports.product_category_fill(spark, large_data).where(
                "split_name = 'test'"
            )
        )
        assert (
            np.mean([label == predicted for _, _, label, predicted in held_out]) >= 0.75
        )

    def test_predicts_a_training_label_for_every_product(self, spark, any_data):
        predictions_df = reports.product_category_fill(spark, any_data)
        assert rows(predictions_df, "product_id") == rows(
            run_sql(any_data, "select product_id from src_products")
        )
        assert set(rows(predictions_df, "predicted")) <= set(
            rows(predictions_df.where("split_name = 'train'"), "label")
        )

    def test_unseen_tokens_fall_back_to_majority_class_without_label_leakage(
        self, spark
    ):
        names = {1: "tin cup", 2: "tin pan", 3: "wool sock", 4: "WOOL hat", 5: "zzz"}
        raw_categories = {
            1: " Kitchen",
            2: "kitchen\t",
            3: "knit   wear",
            4: "MISC",
            5: "only in test",
        }
        records = [
            {"product_id": n, "product_name": names[n], "category": raw_categories[n]}
            for n in names
        ]
        labelled_df = categories.label_products(
            create_df(spark, PRODUCTS.schema, *records)
        )
        predictions_df = categories.predict_categories(
            labelled_df, labelled_df.where("split_name = 'train'")
        )
        expected = to_multiset(("unlabelled", "knit wear"), ("test", "kitchen"))
        assert (
            rows(predictions_df.where("product_id > 3"), "split_name", "predicted")
            == expected
        )
        assert rows(
            categories.predict_categories(labelled_df, labelled_df.limit(0)),
            "predicted",
        ) == to_multiset(*[None] * 5)


class TestSegments:
    @pytest.mark.parametrize(
        "data", ["small_data", "medium_data", "large_data", "odd_data"]
    )
    def test_clusters_are_compact_and_assignments_match_nearest_centroid(
        self, spark, request, data
    ):
        data_dir = request.getfixturevalue(data)
        result = collect_tuples(reports.customer_segments(spark, data_dir))
        assert to_multiset(*[row[:4] for row in result]) == rows(
            run_sql(data_dir, CUSTOMER_RFM_SQL)
        )

        log_rfm = np.log1p(
            np.array([row[1:4] for row in result], dtype=float).clip(min=0)
        )
        features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
        labels = np.array([row[4] for row in result])
        centroids = np.array(
            [features[labels == segment_id].mean(axis=0) for segment_id in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(features)), labels].sum()
            <= 0.4 * (features**2).sum()
        )

    @pytest.mark.parametrize(
        ("spends", "expected"),
        [([], []), ([5], [0]), ([-1, -1], [0, 0]), ([1, 9, 9], [0, 1, 1])],
    )
    def test_fewer_distinct_customers_than_segments(self, spark, spends, expected):
        orders = [
            (n, date(2024, 1, 1), Decimal(spend)) for n, spend in enumerate(spends)
        ]
        orders_df = create_df(
            spark,
            "customer_id bigint, order_date date, total_amount decimal(12,2)",
            *orders
        )
        assert rows(
            segments.segment_customers(segments.build_rfm_profiles(orders_df)),
            "segment",
        ) == to_multiset(*expected)


def test_segmentation_warns_when_max_iterations_is_reached(spark, small_data, caplog):
    reports.customer_segments(spark, small_data, max_iterations=1)
    assert "may not have converged" in caplog.text
