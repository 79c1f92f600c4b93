"""Streaming data quality validation for payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.functions.text import trim_upper
from tillhouse.operators.summaries import count_by
from tillhouse.session import map_concurrently
from tillhouse.shop import PAYMENT_METHODS, PAYMENT_STATUSES
from tillhouse.sources.bronze import landing_day
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.tables import Table
from tillhouse.streaming.runner import for_each_batch

VALID = "valid"
BATCH_ID = "batch_id"

_COUNTS_SCHEMA = "landing_day date, verdict string, n_records bigint"


def get_payment_verdict() -> Column:
    """Return the first validation rule a bronze payment fails, or `VALID`. Null methods and statuses pass."""
    return (
        when(isnull("payment_id"), "null_key")
        .when(isnull("order_id"), "null_order")
        .when(~trim_upper("payment_method").isin(*PAYMENT_METHODS), "bad_method")
        .when(~trim_upper("payment_status").isin(*PAYMENT_STATUSES), "bad_status")
        .otherwise(VALID)
    )


class QualityGate:
    """Routes streamed bronze rows to a `valid` or `quarantine` table based on their validation verdict.

    Every table is partitioned by batch ID, so a replayed micro-batch overwrites its own output. The
    checkpoint that tracks the batch IDs is stored in the same directory as the tables.
    """

    def __init__(self, base_dir: StoragePath, verdict: Column):
        self.verdict = verdict
        self.valid = Table(base_dir / "valid", partition_by=BATCH_ID)
        self.quarantine = Table(base_dir / "quarantine", partition_by=BATCH_ID)
        self._counts = Table(base_dir / "counts", _COUNTS_SCHEMA, partition_by=BATCH_ID)
        self._checkpoint = base_dir / "checkpoint"

    def run(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        for_each_batch(stream_df, self.apply_batch, self._checkpoint)

    def apply_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's valid rows, quarantined rows and verdict counts."""
        validated_df = df.withColumns(
            {"verdict": self.verdict, BATCH_ID: lit(batch_id)}
        )
        outputs = {
            self.valid: validated_df.where(col("verdict") == VALID).drop("verdict"),
            self.quarantine: validated_df.where(col("verdict") != VALID),
            self._counts: count_by(validated_df, BATCH_ID, landing_day(), "verdict"),
        }
        map_concurrently(
            df.sparkSession,
            lambda table: table.replace_partitions(outputs[table], [batch_id]),
            outputs,
        )

    def verdict_counts(self) -> DataFrame:
        """Return total row counts per landing day and verdict, without scanning the underlying rows."""
        return (
            self._counts.read()
            .groupBy("landing_day", "verdict")
            .agg(F.sum("n_records").alias("n_records"))
        )
