"""Resolve job inputs: read each layer from the lakehouse at `root`, falling back to the upstream layer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models.silver import model_name, stage
from tillhouse.models.star import DerivedStar, Star, StoredStar
from tillhouse.plans.layers import write_layer
from tillhouse.shop import ENTITIES, Entity
from tillhouse.sources.folder import BRONZE_PREFIX, read_bronze, read_table
from tillhouse.storage.keyed import ROWS_PER_RANGE
from tillhouse.storage.lakehouse import BRONZE, SILVER, Lakehouse


class LayerReader:
    """Read-only access to a job's input layers."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self._lakehouse = Lakehouse(spark, root) if root else None

    def bronze(self, entity: Entity) -> DataFrame:
        """Read the bronze table from the lakehouse, falling back to the data directory."""
        if self._is_stored(BRONZE, entity.name):
            return self._lakehouse.scan_table(BRONZE, entity.name)
        return read_table(self._spark, self._data_dir, BRONZE_PREFIX + entity.name)

    def silver(self, entity: Entity) -> DataFrame:
        """Read the silver model if materialized, otherwise derive it lazily from bronze, allowing column pruning."""
        if self._is_stored(SILVER, model_name(entity.name)):
            return self._lakehouse.scan_table(SILVER, model_name(entity.name))
        return stage(self.bronze(entity), entity)

    def star(self) -> Star:
        """Return the star schema for reports from the gold layer, or derive it from bronze if there is no lakehouse."""
        # Reports join on surrogate keys but never output them, so the derived schema can use source ids without hashing.
        return (
            StoredStar(self._lakehouse)
            if self._lakehouse
            else DerivedStar(self.silver, key=col)
        )

    def _is_stored(self, layer: str, table_name: str) -> bool:
        return (
            self._lakehouse is not None
            and self._lakehouse.table(layer, table_name).exists()
        )


def bootstrap_lakehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    entities: Iterable[Entity] = ENTITIES,
    rows_per_range: int = ROWS_PER_RANGE,
) -> Lakehouse:
    """Return the lakehouse at `root`, seeding any missing bronze tables from the data directory."""
    lakehouse = Lakehouse(spark, root, rows_per_range)
    missing_entities = [
        entity for entity in entities if not lakehouse.bronze(entity).exists()
    ]
    write_layer(lakehouse, BRONZE, read_bronze(spark, data_dir, missing_entities))
    return lakehouse
