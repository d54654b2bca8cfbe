"""ISO date and timestamp parsing, and calendar arithmetic in UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampType

SECONDS_PER_DAY = 86_400

# Spark's cast also accepts time-only strings and zone names, so input must match this pattern first.
# The capture groups are the date, the time with its separator, and the offset.
_ISO_DATETIME_PATTERN = (
    r"\A *(\d{4}(?:-\d\d?){0,2})"
    r"(?:([ T]\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?)?)?)(?:Z|([+-](?:0\d|1[0-8])(?::?[0-5]\d)?))?)? *\z"
)
# Fast path: nearly all values use one of these formats, which can be cast directly.
_CANONICAL_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_CANONICAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _parse_local_datetime(text: Column) -> Column:
    """Parse an ISO string as ``timestamp_ntz``, ignoring any offset. Return null if invalid."""
    return when(
        text.rlike(_ISO_DATETIME_PATTERN),
        regexp_replace(text, _ISO_DATETIME_PATTERN, "$1$2"),
    ).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse the date part of an ISO string, ignoring any time or offset. Return null if invalid."""
    return when(text.rlike(_CANONICAL_DATE_PATTERN), text.try_cast("date")).otherwise(
        _parse_local_datetime(text).cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO string as a timestamp, defaulting to midnight and UTC. Return null if invalid."""
    normalized = concat(
        _parse_local_datetime(text).cast("string"),
        regexp_replace(text, _ISO_DATETIME_PATTERN, "UTC$3"),
    )
    return (
        when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), concat(text, lit("Z")))
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def coerce_to_timestamp(df: DataFrame, col_name: str) -> Column:
    """Convert a string, date or timestamp column to timestamps, treating values without a time zone as UTC."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return col(col_name)
    return parse_timestamp(col(col_name).cast("string"))


def coerce_to_date(df: DataFrame, col_name: str) -> Column:
    """Convert a string, date or timestamp column to dates."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return to_utc_date(col_name)
    return parse_date(col(col_name).cast("string"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing a date."""
    return trunc(day, "month")
