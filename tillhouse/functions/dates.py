"""Date keys and UTC timestamp/date conversions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_diff,
    date_from_unix_date,
    day,
    floor,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from tillhouse.functions.columns import ColumnOrName, to_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Calendar dateparts are measured in months; the rest have a fixed duration.
MONTHS_PER_DATEPART = {"month": 1, "quarter": 3, "year": 12}
FIXED_LENGTH_DATEPARTS = (
    "microsecond",
    "millisecond",
    "second",
    "minute",
    "hour",
    "day",
    "week",
)

_REFERENCE_MONDAY = datetime(2001, 1, 1, tzinfo=UTC)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def utc_add(datepart: str, periods: Column | int, timestamp: ColumnOrName) -> Column:
    """Add `periods` units of `datepart` to a timestamp in UTC, unaffected by daylight saving time."""
    if datepart in MONTHS_PER_DATEPART:
        date = utc_day(timestamp)
        shifted_date = add_months(
            date, (lit(periods) * MONTHS_PER_DATEPART[datepart]).cast("int")
        )
        return utc_add("day", date_diff(shifted_date, date), timestamp)
    period_micros = _datepart_duration(datepart) // timedelta(microseconds=1)
    return timestamp_micros(
        unix_micros(timestamp) + lit(periods).cast("bigint") * period_micros
    )


def periods_between(datepart: str, start: datetime, end: datetime) -> int:
    """Count the `datepart` boundaries between two UTC timestamps. Weeks start on Monday."""

    def period_index(timestamp: datetime) -> int:
        if datepart in MONTHS_PER_DATEPART:
            return (timestamp.year * 12 + timestamp.month - 1) // MONTHS_PER_DATEPART[
                datepart
            ]
        return (timestamp - _REFERENCE_MONDAY) // _datepart_duration(datepart)

    return period_index(end) - period_index(start)


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return year(date) * 10_000 + month(date) * 100 + day(date)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd key to a date, so reports can derive date attributes without a join."""
    key = to_column(key)
    return make_date(floor(key / 10_000), pmod(floor(key / 100), 100), pmod(key, 100))


def date_attributes(date: ColumnOrName) -> list[Column]:
    """Return the columns of a date dimension."""
    return [
        date_key(date).alias("date_key"),
        to_column(date).alias("date"),
        day(date).alias("day"),
        month(date).alias("month"),
        quarter(date).alias("quarter"),
        year(date).alias("year"),
    ]


def _datepart_duration(datepart: str) -> timedelta:
    if datepart not in FIXED_LENGTH_DATEPARTS:
        raise ValueError(
            f"datepart must be one of {[*FIXED_LENGTH_DATEPARTS, *MONTHS_PER_DATEPART]}, not {datepart!r}"
        )
    return timedelta(**{f"{datepart}s": 1})
