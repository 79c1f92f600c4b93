"""Column profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.functions.columns import exact_column
from tillhouse.functions.sketches import distinct_sketch, fingerprint
from tillhouse.quality.rows import is_empty_string


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and blank counts and an approximate distinct count per column in a single scan."""
    projections, profiles = [], []
    for index, field in enumerate(df.schema):
        value = exact_column(field.name)
        hash_col = f"filled_{index}"
        blank_col = f"blank_{index}"
        is_blank = (
            is_empty_string(value)
            if isinstance(field.dataType, StringType)
            else lit(False)
        )
        projections += [
            when(value.isNotNull(), fingerprint(value)).alias(hash_col),
            is_blank.alias(blank_col),
        ]
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(hash_col)).alias("null_count"),
                count_if(blank_col).alias("blank_count"),
                hll_sketch_estimate(distinct_sketch(hash_col)).alias("approx_distinct"),
            )
        )
    # A plain projection would be collapsed into the sketch aggregates, which evaluate their input without codegen.
    hashed = df.select(inline(array(struct(projections))))
    return hashed.agg(array(profiles).alias("columns")).select(inline("columns"))
