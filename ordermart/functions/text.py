"""Text normalization and parsing of strings into typed values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
    when,
)

from ordermart.functions.dates import parse_date, parse_timestamp

_NUMERIC_PATTERNS = {
    "int": r"\A[+-]?\d+\z",
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z",
}


def normalize_email(email: Column | str) -> Column:
    """Lowercase an email address and trim spaces, without validating it. Other whitespace is preserved."""
    return lower(trim(email))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing whitespace to single spaces."""
    return trim(regexp_replace(lower(name), r"[ \t\r\n]+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the sorted, distinct trigrams (substrings of three code points) of a string."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Strictly parse a string as ``data_type``. Return null for malformed or infinite values."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text)
    if data_type == "timestamp":
        return parse_timestamp(text)
    number = text.try_cast(data_type)
    is_number = text.rlike(_NUMERIC_PATTERNS[data_type])
    return when(
        is_number & (F.abs(number) < math.inf) if data_type == "double" else is_number,
        number,
    )
