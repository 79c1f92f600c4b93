"""URL component extraction.

URLs are split with string operations because `parse_url` cannot extract the host from a URL without a scheme.
Values are not decoded, and case is preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    replace,
    split_part,
    substring_index,
)

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.functions.text import empty_to_null

# Scheme prefixes to strip from URLs, in order.
APP_SCHEMES = ("android-app://",)
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, including any port: the text between the scheme and the first '/' or '?'."""
    return regexp_extract(_strip_schemes(url, APP_SCHEMES + WEB_SCHEMES), "^[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text between the first '/' after the scheme and the next '?'.

    If there is no '/', the path is empty when the URL has a query string, and is everything after the scheme otherwise.
    """
    return regexp_extract(
        _strip_schemes(url, WEB_SCHEMES), r"^(?:[^/]*+/|(?![^?]*+\?))([^?]*)", 1
    )


def url_parameter(url: ColumnOrName, name: Column | str) -> Column:
    """Extract the value after the first `name=`, or null if it is missing or empty. `xname=` also matches."""
    after_key = split_part(url, concat(lit(name), lit("=")), lit(2))
    return empty_to_null(substring_index(after_key, "&", 1))


def _strip_schemes(url: ColumnOrName, schemes: Sequence[str]) -> Column:
    stripped = to_column(url)
    for scheme in schemes:
        stripped = replace(stripped, lit(scheme))
    return stripped
