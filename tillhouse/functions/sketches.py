"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

from tillhouse.functions.columns import ColumnOrName

# 2^14 registers give a standard error of about 0.8%.
LOG2_REGISTERS = 14


def fingerprint(value: ColumnOrName) -> Column:
    """Hash a value of any type, including null and the empty string, to an integer that a sketch can count."""
    return xxhash64(value)


def distinct_sketch(fingerprints: ColumnOrName) -> Column:
    """Aggregate the non-null fingerprints into a HyperLogLog sketch."""
    return hll_sketch_agg(fingerprints, LOG2_REGISTERS)
