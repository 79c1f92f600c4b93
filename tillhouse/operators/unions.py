"""Union operations for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from tillhouse.functions.columns import exact_column, to_expression


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name as a balanced tree, which keeps plan analysis fast for hundreds of inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to unite")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_relations(
    relations: Mapping[str, DataFrame],
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union tables with different schemas, labelling each row with the name of its source table.

    Columns are matched by name, case-insensitively, and missing columns are filled with nulls. Each column is
    cast to the type of its first occurrence, unless `column_override` specifies another. `where` filters each
    input before projection, so it can reference excluded columns.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    included = {name.lower() for name in include}
    excluded = {name.lower() for name in exclude}
    type_overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }
    fields = {
        lower_name: field
        for lower_name, field in _collect_fields(relations.values()).items()
        if lower_name not in excluded and (not included or lower_name in included)
    }
    if relations and not fields:
        raise ValueError(f"no columns are left of {', '.join(relations)}")

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        input_cols = {column.lower(): exact_column(column) for column in df.columns}
        source_label = (
            [lit(name).alias(source_column_name)] if source_column_name else []
        )
        aligned_cols = [
            input_cols.get(lower_name, lit(None))
            .cast(type_overrides.get(lower_name, field.dataType))
            .alias(field.name)
            for lower_name, field in fields.items()
        ]
        return (df if where is None else df.where(to_expression(where))).select(
            *source_label, *aligned_cols
        )

    return union_all(align_schema(name, df) for name, df in relations.items())


def _collect_fields(dfs: Iterable[DataFrame]) -> dict[str, StructField]:
    fields: dict[str, StructField] = {}
    for df in dfs:
        for field in df.schema:
            fields.setdefault(field.name.lower(), field)
    return fields
