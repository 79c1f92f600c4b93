"""Ingestion of CSV files with a header row and a declared schema.

Records are single-line and comma-delimited. Fields may be double-quoted, with inner quotes doubled. Empty
fields are null and whitespace is preserved. Spark's parser accepts unclosed quotes and parses dates leniently,
so quoting and value formats are validated separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, when

from tillhouse.shop import Entity
from tillhouse.sources.quarantine import REJECT_REASON, load_or_quarantine
from tillhouse.sources.text_files import read_lines_with_position
from tillhouse.storage.tables import Table

_QUOTED_FIELD = r'(?:"[^"]*+")++'
_UNQUOTED_FIELD = r'(?:[^",]++(?:"[^",]*+"[^",]*+)*+)?+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_NON_CHARACTER = "\uffff"
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": _NON_CHARACTER}

# Required text format for each data type. Timestamps are UTC.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}


def load_csv(
    spark: SparkSession, path: str, entity: Entity, target: Table, quarantine: Table
) -> DataFrame:
    """Load the CSV files under `path` into `target`, routing invalid lines to `quarantine`."""
    parsed_df = parse_csv_lines(read_csv_lines(spark, path), entity)
    return load_or_quarantine(
        parsed_df,
        list(entity.columns),
        target,
        ["file_name", "file_path", "line"],
        quarantine,
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines after each header. Unlike Spark's CSV reader, this keeps lines of only spaces."""
    return (
        read_lines_with_position(spark, path)
        .where("not is_first and line != ''")
        .select("file_name", "file_path", "line")
    )


def parse_csv_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse each `line` into the entity's typed columns and set `reject_reason` on invalid records."""
    string_schema = ", ".join(f"{name} string" for name in entity.columns)
    # Parse only well-formed lines, because exceeding the parser's column limit would fail the whole job.
    is_well_formed = _has_fields(f"{{{len(entity.columns) - 1}}}")
    parsed_df = lines.withColumn(
        "_fields",
        when(is_well_formed, from_csv("line", string_schema, _QUOTE_ESCAPE_OPTIONS)),
    )
    fields = col("_fields")
    typed_df = parsed_df.withColumns(
        {name: _parse_value(fields[name], ddl) for name, ddl in entity.columns.items()}
    )

    reason = when(
        fields.isNull(),
        when(_has_fields("*+"), "wrong number of fields").otherwise("bad quoting"),
    )
    for name in entity.columns:
        if name in entity.required:
            reason = reason.when(fields[name].isNull(), f"missing {name}")
        reason = reason.when(
            fields[name].isNotNull() & col(name).isNull(), f"invalid {name}"
        )
    return typed_df.withColumn(REJECT_REASON, reason).drop("_fields")


def _has_fields(delimiter_quantifier: str) -> Column:
    """Check that `line` is correctly quoted and its delimiter count matches the given regex quantifier."""
    return col("line").rlike(rf"\A{_FIELD}(?:,{_FIELD}){delimiter_quantifier}\z")


def _parse_value(text: Column, data_type: str) -> Column:
    value = (concat(text, lit("Z")) if data_type == "timestamp" else text).try_cast(
        data_type
    )
    pattern = _TYPE_PATTERNS.get(data_type)
    return when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value
