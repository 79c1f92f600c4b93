"""String normalization. Trimming removes only spaces (U+0020); tabs and non-breaking spaces are preserved."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    upper,
)

from tillhouse.functions.columns import ColumnOrName

_SLUG_SEPARATORS = "[ -]+"
_SLUG_INVALID_CHARS = "[^a-z0-9_]"


def trim_lower(text: ColumnOrName) -> Column:
    return lower(trim(text))


def trim_upper(text: ColumnOrName) -> Column:
    return upper(trim(text))


def trim_title(text: ColumnOrName) -> Column:
    """Trim and capitalize each space-separated word. Hyphens and apostrophes are not word boundaries."""
    return initcap(trim(text))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive spaces, tabs and non-breaking spaces into one space, then trim."""
    return trim(regexp_replace(text, "[ \t\u00a0]+", " "))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def slugify(text: ColumnOrName) -> Column:
    """Convert text to a slug of lowercase ASCII letters, digits and underscores."""
    return regexp_replace(
        regexp_replace(lower(text), _SLUG_SEPARATORS, "_"), _SLUG_INVALID_CHARS, ""
    )


def safe_identifier(name: str) -> str:
    """Slugify a column name so it can be used as an unquoted SQL identifier."""
    identifier = re.sub(
        _SLUG_INVALID_CHARS, "", re.sub(_SLUG_SEPARATORS, "_", name.lower())
    )
    return f"_{identifier}" if identifier[:1].isdigit() else identifier
