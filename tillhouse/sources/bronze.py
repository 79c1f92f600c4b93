"""The bronze schema: four ingestion metadata columns, followed by the source columns with widened types."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, unix_micros
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from tillhouse.functions.columns import ColumnOrName, exact_column
from tillhouse.functions.dates import utc_day, utc_month
from tillhouse.operators.dedup import latest_per_key
from tillhouse.shop import Entity

METADATA_COLUMNS = {
    "_raw_id": "string",
    "_extracted_at": "timestamp",
    "_meta": "string",
    "_generation_id": "bigint",
}

_WIDE_DECIMAL = DecimalType(38, 10)
_NO_CHANGES = '{"changes":[]}'


def landing_day() -> Column:
    """Return the UTC ingestion date of a bronze row."""
    return utc_day("_extracted_at").alias("landing_day")


def landing_month() -> Column:
    """Return the first day of a bronze row's UTC ingestion month."""
    return utc_month("_extracted_at").alias("landing_month")


def version_columns(change_time_col: str | None) -> list[str]:
    """Return the columns that order a key's versions: update timestamp, if any, then ingestion time and raw ID."""
    return ([change_time_col] if change_time_col else []) + ["_extracted_at", "_raw_id"]


def get_latest_rows(
    bronze: DataFrame, entity: Entity, few_duplicates: bool = False
) -> DataFrame:
    """Return the latest bronze row per primary key, unmodified. `few_duplicates` is passed to `latest_per_key`."""
    return latest_per_key(
        bronze, [entity.key], version_columns(entity.change_time), few_duplicates
    )


def bronze_schema(entity: Entity) -> StructType:
    """Build the bronze schema: metadata columns, then the entity's columns with widened types."""
    column_types = {**METADATA_COLUMNS, **entity.columns}
    return StructType(
        [
            StructField(name, _widen_type(DataType.fromDDL(ddl)))
            for name, ddl in column_types.items()
        ]
    )


def to_bronze_rows(
    source: DataFrame,
    key_columns: Sequence[ColumnOrName],
    extracted_at: datetime | Column,
    generation_id: int = 1,
) -> DataFrame:
    """Add ingestion metadata to source rows and widen their types without changing any values.

    `key_columns` must uniquely identify a row within a batch. `_raw_id` is derived deterministically from them,
    the generation and the extraction time, so a retried task or job produces the same IDs.
    """
    widened_columns = [
        exact_column(field.name).cast(_widen_type(field.dataType)).alias(field.name)
        for field in source.schema
    ]
    extracted_at_col = lit(extracted_at)
    batch_id = concat_ws("-", lit(generation_id), F.hex(unix_micros(extracted_at_col)))
    raw_id = concat_ws("-", batch_id, *key_columns)
    return source.select(
        raw_id.alias("_raw_id"),
        extracted_at_col.alias("_extracted_at"),
        lit(_NO_CHANGES).alias("_meta"),
        lit(generation_id).cast("bigint").alias("_generation_id"),
        *widened_columns,
    )


def _widen_type(data_type: DataType) -> DataType:
    """Widen numeric types to allow for source schema evolution. Decimals that would lose digits keep their type."""
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, DecimalType):
        spare_digits = (
            _WIDE_DECIMAL.precision
            - _WIDE_DECIMAL.scale
            - (data_type.precision - data_type.scale)
        )
        if spare_digits >= 0 and data_type.scale <= _WIDE_DECIMAL.scale:
            return _WIDE_DECIMAL
    return data_type
