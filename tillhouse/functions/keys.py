"""Surrogate keys hashed from natural keys, so facts and dimensions get matching keys without a lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from tillhouse.functions.columns import ColumnOrName, to_column

# Null placeholder and field separator for the hash input. Stored keys depend on both.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*fields: ColumnOrName, nulls_as_empty: bool = False) -> Column:
    """Return the MD5 hex digest of the fields concatenated as strings. The result is never null.

    `nulls_as_empty` reproduces legacy keys, which do not distinguish null from an empty string. The separator
    is not escaped, so ("a-b", "c") and ("a", "b-c") collide.
    """
    if not fields:
        raise ValueError("a surrogate key needs at least one field")
    null_placeholder = lit("" if nulls_as_empty else NULL_TOKEN)
    string_fields = [
        coalesce(to_column(field).cast("string"), null_placeholder) for field in fields
    ]
    return md5(concat_ws(SEPARATOR, *string_fields))
