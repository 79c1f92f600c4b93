"""Check that lake exports and aggregations use bounded memory per task."""

import re
from datetime import date
from decimal import Decimal
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.support import (
    utc_datetime,
    to_multiset,
    get_executed_plan,
    create_bronze_df,
    rows,
)
from tillhouse.operators import summaries
from tillhouse.shop import ORDER_ITEMS
from tillhouse.sources import lake
from tillhouse.storage.tables import MAX_FILES_PER_TASK

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_monthly_totals_scale_shuffle_partitions_with_id_count(spark, folder):
    january = [
        {"_raw_id": str(n % 70), "order_item_id": n % 35, "unit_price": Decimal(2)}
        for n in range(99)
    ]
    february = [{"_raw_id": "0", "_extracted_at": utc_datetime(1, month=2)}]
    lake_table = lake.monthly_lake(folder / "lake")
    lake.export_all(
        create_bronze_df(spark, ORDER_ITEMS, *january, *february), lake_table
    )
    with patch.object(summaries, "IDS_PER_TASK", 10):
        totals_df = lake.monthly_line_totals(lake_table)
    assert rows(totals_df) == to_multiset(
        (date(2024, 1, 1), 99, 70, 35, 198), (date(2024, 2, 1), 1, 1, 0, 0)
    )
    plan = get_executed_plan(totals_df)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*(_raw_id|order_item_id)#\w+, (\d+)\), (\w+)",
        plan,
    )
    assert sorted(shuffles) == [
        (name, "11", "REPARTITION_BY_NUM") for name in ("_raw_id", "order_item_id")
    ]


def test_export_uses_concurrent_file_writers_and_restores_session_config(spark, folder):
    items_df = create_bronze_df(spark, ORDER_ITEMS, {"order_item_id": 1})
    lake_table = lake.monthly_lake(folder / "lake")
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_CONF)))
        original_parquet(*args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        lake.export_months(items_df, lake_table, lake.export_all(items_df, lake_table))
    assert writer_limits == [MAX_FILES_PER_TASK] * 2
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
