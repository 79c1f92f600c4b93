"""Tillhouse: a retail medallion pipeline, data quality checks and sales reports built on PySpark."""

__version__ = "0.1.0"
