"""Lakehouse layers, each stored as a directory of tables under a common root."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import map_concurrently
from tillhouse.shop import Entity
from tillhouse.storage.catalog import publish_view
from tillhouse.storage.keyed import KEY_RANGE, ROWS_PER_RANGE, KeyedTable
from tillhouse.storage.paths import StoragePath
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.storage.tables import RETAINED_GENERATIONS, Table

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
SOURCE = "source"
QUARANTINE = "quarantine"


class Lakehouse:
    """Tables stored at `<root>/<layer>/<name>`. Without a root, they are deleted when the Spark application exits.

    `rows_per_range` is passed to each `KeyedTable`, and `kept_generations` to all tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rows_per_range: int = ROWS_PER_RANGE,
        kept_generations: int = RETAINED_GENERATIONS,
    ):
        self.spark = spark
        self.rows_per_range = rows_per_range
        self.kept_generations = kept_generations
        self.root = (
            StoragePath(spark, root) if root else create_scratch_dir(spark, "lakehouse")
        )

    def table(self, layer: str, name: str) -> Table:
        """Return a table for overwrites and appends. Schema evolution is enabled only for bronze."""
        return Table(
            self.root / layer / name,
            evolving=layer == BRONZE,
            kept_generations=self.kept_generations,
        )

    def keyed_table(self, layer: str, name: str, key: str) -> KeyedTable:
        """Return a table that supports merges on `key`."""
        return KeyedTable(
            self.root / layer / name,
            key,
            None,
            self.rows_per_range,
            self.kept_generations,
        )

    def bronze(self, entity: Entity) -> KeyedTable:
        """Return the bronze table that an entity is synced into."""
        return self.keyed_table(BRONZE, entity.name, entity.key)

    def scan_table(self, layer: str, name: str) -> DataFrame:
        """Read a table, whether or not it is partitioned by key range."""
        return self.table(layer, name).read().drop(KEY_RANGE)

    def scan_layer(
        self, layer: str, names: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the named tables in a layer, or all of them by default."""
        names = self.table_names(layer) if names is None else names
        return dict(
            zip(
                names,
                map_concurrently(self.spark, partial(self.scan_table, layer), names),
                strict=True,
            )
        )

    def materialize_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Create or overwrite a table with `df` and return a DataFrame backed by the written files."""
        return self.table(layer, name).replace(df)

    def table_names(self, layer: str) -> list[str]:
        return [table_dir.name for table_dir in (self.root / layer).children()]

    def publish(
        self,
        layer: str,
        schema: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Register a layer, or its already loaded `tables`, as catalog views for SQL and BI tools."""
        tables = self.scan_layer(layer) if tables is None else tables

        def publish_table(name: str) -> None:
            path = self.root / layer / name
            publish_view(
                self.spark,
                schema or layer,
                name,
                path,
                tables[name].columns,
                evolving=layer == BRONZE,
            )

        map_concurrently(self.spark, publish_table, tables)
