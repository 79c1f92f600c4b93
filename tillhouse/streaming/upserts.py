"""Streaming upserts that keep the latest version of each key."""

from pyspark.sql import DataFrame

from tillhouse.models.gold import dim_customer
from tillhouse.models.silver import TEXT_RULES
from tillhouse.operators.projection import standardize_text
from tillhouse.shop import CUSTOMERS
from tillhouse.sources.bronze import version_columns
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.paths import StoragePath
from tillhouse.streaming.runner import for_each_batch

CUSTOMER_VERSION_COLUMNS = version_columns(CUSTOMERS.change_time)


def stream_upsert(
    changes: DataFrame,
    target: KeyedTable,
    checkpoint: StoragePath,
    cursor_column: str | None = "updated_at",
) -> None:
    """Upsert a stream of bronze rows. A late-arriving older version never overwrites a newer one."""
    for_each_batch(
        changes,
        lambda batch_df, _: target.upsert(batch_df, version_columns(cursor_column)),
        checkpoint,
    )


def build_versioned_dimension(customers: DataFrame) -> DataFrame:
    """Build dimension rows from bronze customers, keeping the version columns to compare with later updates."""
    return dim_customer(
        standardize_text(customers, TEXT_RULES[CUSTOMERS.name]),
        *CUSTOMER_VERSION_COLUMNS
    )
