"""Strict JSON parsing.

`from_json` ignores trailing content and coerces any value into a string field. These helpers require exactly
one complete document, and fields declared as `variant` keep their JSON type so it can be validated.
Use `variant` only for leaf fields: a duplicate key anywhere inside a variant makes the entire value null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from tillhouse.functions.columns import ColumnOrName

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse `text` into a struct of `fields`, or return null unless it is exactly one complete JSON object."""
    # Detect trailing content by wrapping the text in an array, followed by its checksum as a sentinel. The array
    # parses to exactly these two elements only if the document spans the entire text.
    checksum = F.hash(text)
    envelope = concat(
        lit("["), text, lit(',{"_checksum":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        envelope, f"array<struct<{fields}, _checksum int>>", _STANDARD_JSON
    )

    def extract_payload(items: Column) -> Column:
        return when(
            (array_size(items) == 2) & (get(items, 1)["_checksum"] == checksum),
            get(items, 0),
        )

    # Bind the result to a lambda variable to avoid reparsing the JSON on every reference.
    return transform(array(parsed), extract_payload)[0]


def as_string(value: ColumnOrName) -> Column:
    """Return the unescaped value if it is a JSON string, otherwise null."""
    return _cast_if_json_type(value, "^STRING", "string")


def as_integer(value: ColumnOrName) -> Column:
    """Return the value if it is an integer literal that fits in 64 bits, otherwise null."""
    return _cast_if_json_type(value, "^BIGINT", "bigint")


def as_number(value: ColumnOrName, data_type: str) -> Column:
    """Return the value if it is a number that fits `data_type`, otherwise null. Decimals round half away from zero."""
    return _cast_if_json_type(value, "^(BIGINT|DECIMAL|DOUBLE)", data_type)


def as_written_decimal(
    value: ColumnOrName, text: ColumnOrName, field: str, data_type: str
) -> Column:
    """Convert the top-level `field` of `text` like `as_number`, rounding from the original JSON literal.

    A variant stores numbers with an exponent or more than 38 digits as doubles, so those are reparsed.
    """
    # Outside these bounds the double gives the correct result, and expanding an extreme exponent can be very slow.
    needs_reparse = F.abs(_cast_if_json_type(value, "^DOUBLE", "double")).between(
        1e-40, 1e40
    )
    return when(
        needs_reparse, from_json(text, f"{field} {data_type}")[field]
    ).otherwise(as_number(value, data_type))


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_json_type(value, "^BOOLEAN", "boolean")


def _cast_if_json_type(
    value: ColumnOrName, type_pattern: str, data_type: str
) -> Column:
    return when(
        schema_of_variant(value).rlike(type_pattern),
        try_variant_get(value, "$", data_type),
    )
