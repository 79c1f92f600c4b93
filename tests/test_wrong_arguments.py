"""Invalid arguments raise an error that names the argument, before any data is read."""

import pytest

from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.reshape import pivot
from tillhouse.operators.summaries import bucket_histogram
from tillhouse.quality.comparisons import check_equality
from tillhouse.quality.reconcile import find_sync_drift
from tillhouse.quality.sequences import check_exclusive_ranges
from tillhouse.reports.dashboard import sales_trend
from tillhouse.shop import ORDER_ITEMS

INVALID_CALLS = {
    "min_shared": lambda df: find_frequent_pairs(df, 0),
    "cmp": lambda df: pivot(df, [], "id", [1], cmp="~"),
    "distinct": lambda df: pivot(df, [], "id", [1], agg="median", distinct=True),
    "min_value": lambda df: bucket_histogram(df, "id", 5, 5, 1),
    "exclude_columns": lambda df: check_equality(df, df, ["id"], ["id"]),
    "change time": lambda df: find_sync_drift(df, df, ORDER_ITEMS),
    "gaps": lambda df: check_exclusive_ranges(df, "id", "id", gaps="sometimes"),
    "grains": lambda df: sales_trend(df, df, ["decade"]),
}


@pytest.mark.parametrize("culprit", INVALID_CALLS)
def test_error_message_names_invalid_argument(spark, culprit):
    with pytest.raises(ValueError, match=culprit):
        INVALID_CALLS[culprit](spark.range(1))
