import pytest

from tests.support import session_settings


@pytest.fixture
def fragmented(spark):
    """Disable coalescing and broadcast joins and shrink Arrow batches, so small inputs span partitions and batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        yield
