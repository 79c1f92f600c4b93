"""Routing of valid records to a target table, and invalid records to quarantine with a reject reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table

REJECT_REASON = "reject_reason"


def load_or_quarantine(
    df: DataFrame,
    target_columns: Sequence[str],
    target: Table,
    quarantine_columns: Sequence[str],
    quarantine: Table,
) -> DataFrame:
    """Overwrite `target` with the rows that have no `reject_reason`, and `quarantine` with the rest.

    The input is materialized so it is parsed only once for both writes. Returns the valid rows as written.
    """
    is_rejected = col(REJECT_REASON).isNotNull()
    staged_df = materialize(
        df.select(
            *target_columns,
            REJECT_REASON,
            when(is_rejected, struct(*quarantine_columns)).alias("_evidence")
        )
    )
    valid_df, _ = run_concurrently(
        df.sparkSession,
        lambda: target.replace(staged_df.where(~is_rejected).select(*target_columns)),
        lambda: quarantine.replace(
            staged_df.where(is_rejected).select("_evidence.*", REJECT_REASON)
        ),
    )
    return valid_df
