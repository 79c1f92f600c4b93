from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count_if, desc, expr, lit, upper
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import (
    to_multiset,
    crashing,
    list_data_files,
    rows,
    run_sql,
    collect_tuples,
)
from tillhouse.jobs import ingestion, layers
from tillhouse.jobs.plain_sql import load_reference_sql
from tillhouse.plans import medallion
from tillhouse.plans.medallion import STAGES, MedallionRun
from tillhouse.shop import PAYMENTS
from tillhouse.sources.folder import read_source
from tillhouse.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse


@pytest.fixture(scope="module")
def source(spark, small_data):
    return read_source(spark, small_data)


@pytest.fixture(scope="module")
def unbroken(spark, small_data):
    """Return the baseline lakehouse and run report from an uninterrupted full run."""
    lakehouse = Lakehouse(spark)
    return lakehouse, layers.medallion_full_run(spark, small_data, str(lakehouse.root))


def failed_checks(outcomes) -> list[str]:
    return [check for outcome in outcomes for check in outcome.failed_checks]


def test_clean_source_passes_all_stages(small_data, source, unbroken):
    row_counts = {name: df.count() for name, df in source.items()}
    [(day_count,)] = collect_tuples(
        run_sql(
            small_data, "select max(order_date) - min(order_date) + 1 from src_orders"
        )
    )
    expected = [
        *[("bronze", name, row_count) for name, row_count in row_counts.items()],
        *[
            ("silver", f"stg_{name}", row_count)
            for name, row_count in row_counts.items()
        ],
        ("gold", "dim_customer", row_counts["customers"]),
        ("gold", "dim_product", row_counts["products"]),
        ("gold", "dim_date", day_count),
        ("gold", "fact_sales", row_counts["order_items"]),
        ("reconcile", "source_target", 7),
    ]
    assert rows(unbroken[1]) == to_multiset(*[(*row, 0, "ok") for row in expected])


def test_interrupted_run_resumes_without_repeating_completed_steps(
    lakehouse, source, unbroken
):
    def run_pipeline():
        run = MedallionRun(lakehouse, source, "tonight", full_refresh=True)
        return run.report(run.execute())

    with crashing(Lakehouse, "materialize_table", on_call=3):
        run_pipeline()
    bronze_files = list_data_files(lakehouse.root / BRONZE)
    assert rows(run_pipeline()) == rows(unbroken[1])
    assert list_data_files(lakehouse.root / BRONZE) == bronze_files
    for name, expected_df in unbroken[0].scan_layer(GOLD).items():
        assert rows(lakehouse.scan_table(GOLD, name)) == rows(expected_df)

    all_files = list_data_files(lakehouse.root)
    assert rows(run_pipeline()) == rows(unbroken[1])
    assert list_data_files(lakehouse.root) == all_files


def test_failed_silver_check_skips_gold_build(lakehouse, source, caplog):
    lakehouse.materialize_table(source["products"], GOLD, "dim_product")
    gold_files = list_data_files(lakehouse.root / GOLD)
    invalid_orders_df = source["orders"].withColumn("status", lit("shipped"))
    outcomes = MedallionRun(lakehouse, source | {"orders": invalid_orders_df}).execute()
    assert failed_checks(outcomes) == ["stg_orders.status.accepted_values"]
    assert "stg_orders.status.accepted_values" in caplog.text
    assert [outcome.name for outcome in outcomes if outcome.status == "skipped"] == [
        *STAGES[GOLD],
        "source_target",
    ]
    assert list_data_files(lakehouse.root / GOLD) == gold_files


def test_reconciliation_detects_updates_missed_by_incremental_cursor(
    lakehouse, source, unbroken
):
    for name, df in unbroken[0].scan_layer(BRONZE).items():
        lakehouse.materialize_table(df, BRONZE, name)
    repriced_df = source["order_items"].withColumn(
        "unit_price", lit(Decimal(1)).cast("decimal(10,2)")
    )
    assert failed_checks(
        MedallionRun(lakehouse, source | {"order_items": repriced_df}).execute()
    ) == ["sales"]


def test_concurrent_source_insert_does_not_fail_run(spark, lakehouse, source):
    live_source = dict(source)
    original_refresh = medallion.sync_full_refresh
    last_item_df = source["order_items"].orderBy(desc("order_item_id")).limit(1)
    live_source["order_items"] = live_source["order_items"].union(
        last_item_df.withColumn("order_item_id", expr("order_item_id + 1"))
    )

    def refresh_from_snapshot(_, bronze_table, extracted_at):
        return original_refresh(
            source[bronze_table.path.name], bronze_table, extracted_at
        )

    with patch.object(medallion, "sync_full_refresh", refresh_from_snapshot):
        outcomes = MedallionRun(
            lakehouse, live_source, full_refresh=True, live_source=True
        ).execute()
    assert {outcome.status for outcome in outcomes} == {"ok"}
    assert spark.table("gold.fact_sales").count() == source["order_items"].count()


def test_incremental_run_supports_single_table_full_refresh(
    spark, lakehouse, source, unbroken
):
    for name, df in unbroken[0].scan_layer(BRONZE).items():
        lakehouse.materialize_table(df, BRONZE, name)
    repriced_df = source["order_items"].withColumn(
        "unit_price", lit(Decimal(1)).cast("decimal(10,2)")
    )
    outcomes = MedallionRun(
        lakehouse, source | {"order_items": repriced_df}, full_refresh=["order_items"]
    ).execute()
    assert {outcome.status for outcome in outcomes} == {"ok"}
    assert [
        outcome.name
        for outcome in outcomes
        if outcome.rows_extracted == outcome.row_count
    ] == ["order_items"]
    assert rows(
        spark.sql("select distinct unit_price from gold.fact_sales")
    ) == to_multiset(1)
    with pytest.raises(ValueError, match="no such tables"):
        MedallionRun(lakehouse, source, full_refresh=["lines"])


def test_publish_layers_returns_data_dictionary_for_latest_build(
    spark, odd_data, empty_data
):
    queries = load_reference_sql() | {
        name: f"from raw_{name}" for name in STAGES[BRONZE]
    }
    for data_dir in (empty_data, odd_data):
        expected = []
        for schema, layer in (("raw", BRONZE), (SILVER, SILVER), (GOLD, GOLD)):
            for name in STAGES[layer]:
                table = run_sql(data_dir, queries[name])
                for position, field in enumerate(from_arrow_schema(table.schema), 1):
                    counts = len(table), table[field.name].null_count
                    expected.append(
                        (
                            schema,
                            name,
                            field.name,
                            position,
                            field.dataType.simpleString(),
                            *counts,
                        )
                    )
        assert rows(layers.publish_layers(spark, data_dir)) == to_multiset(*expected)


def test_payment_sync_is_idempotent_and_assigns_sequential_ids(
    spark, small_data, lakehouse
):
    first_run_rows = rows(
        ingestion.settle_and_sync_payments(spark, small_data, str(lakehouse.root))
    )
    payments_df = ingestion.settle_and_sync_payments(
        spark, small_data, str(lakehouse.root)
    )
    assert rows(payments_df) == first_run_rows and payments_df.dtypes == list(
        PAYMENTS.columns.items()
    )
    assert rows(payments_df, "payment_id") == to_multiset(
        *range(1, lakehouse.bronze(PAYMENTS).read().count() + 1)
    )
    derived_df = ingestion.price_and_settle_orders(spark, small_data)
    expected = rows(
        derived_df,
        "order_id",
        "amount",
        upper("payment_status"),
        lit(ingestion.SETTLEMENT_TIME),
    )
    assert (
        rows(payments_df, "order_id", "amount", "payment_status", "updated_at")
        == expected
    )


def test_invalid_bronze_data_is_reported_per_table(spark, odd_data, lakehouse):
    report_df = layers.medallion_incremental_run(spark, odd_data, str(lakehouse.root))
    check_results_df = layers.silver_build(spark, odd_data, str(lakehouse.root))
    model_failures_df = check_results_df.groupBy("model", "model_rows").agg(
        count_if(~col("passed"))
    )
    assert rows(
        report_df.where("stage = 'silver'"), "name", "row_count", "failed_checks"
    ) == rows(model_failures_df)
    downstream_df = report_df.where("stage in ('gold', 'reconcile')")
    assert rows(downstream_df, "row_count", "failed_checks", "status") == to_multiset(
        *[(None, None, "skipped")] * 5
    )


def test_crashed_stage_is_retried_once(spark, empty_data):
    def run_with_crashes(crash_count: int):
        errors = [OSError("storage is down")] * crash_count
        original_silver_models = medallion.silver_models

        def flaky_silver_models(read_bronze):
            if errors:
                raise errors.pop()
            return original_silver_models(read_bronze)

        with patch.object(medallion, "silver_models", flaky_silver_models):
            return layers.medallion_full_run(spark, empty_data)

    assert rows(run_with_crashes(1), "status") == to_multiset(*["ok"] * 15)
    with pytest.raises(OSError, match="storage is down"):
        run_with_crashes(2)
