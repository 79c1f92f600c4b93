"""Readers for a folder of input tables, each stored as a file or directory named `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import map_concurrently
from tillhouse.shop import ENTITIES, Entity
from tillhouse.storage.paths import StoragePath

SOURCE_PREFIX = "src_"
BRONZE_PREFIX = "raw_"
_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Return the named tables in the given order, inferring their schemas concurrently."""
    return map_concurrently(spark, lambda name: read_table(spark, folder, name), names)


def table_names(spark: SparkSession, folder: str) -> list[str]:
    entries = [entry.name for entry in StoragePath(spark, folder).children()]
    return [name.removesuffix(_SUFFIX) for name in entries if name.endswith(_SUFFIX)]


def read_source(
    spark: SparkSession, folder: str, entities: Iterable[Entity] = ENTITIES
) -> dict[str, DataFrame]:
    """Read the source database snapshot, keyed by entity name."""
    return _read_entities(spark, folder, SOURCE_PREFIX, entities)


def read_bronze(
    spark: SparkSession, folder: str, entities: Iterable[Entity] = ENTITIES
) -> dict[str, DataFrame]:
    """Read the bronze tables written by previous syncs, keyed by entity name."""
    return _read_entities(spark, folder, BRONZE_PREFIX, entities)


def _read_entities(
    spark: SparkSession, folder: str, prefix: str, entities: Iterable[Entity]
) -> dict[str, DataFrame]:
    names = [entity.name for entity in entities]
    return dict(
        zip(
            names,
            read_tables(spark, folder, *[prefix + name for name in names]),
            strict=True,
        )
    )
