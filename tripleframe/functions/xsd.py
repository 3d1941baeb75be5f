"""XSD lexical forms as native values. Text that does not fit, untrimmed, gives null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when

from tripleframe.functions.escapes import matches_fully

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DOUBLE_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?|[+-]?INF|NaN"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)"


def as_integer(text: Column) -> Column:
    return _cast_if_matches(text, r"[+-]?\d++", "bigint")


def as_decimal(text: Column) -> Column:
    """Rounded half away from zero to ten places."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "decimal(38,10)")


def as_double(text: Column) -> Column:
    return _cast_if_matches(text, _DOUBLE_PATTERN, "double")


def as_boolean(text: Column) -> Column:
    return _cast_if_matches(text, "true|false|1|0", "boolean")


def as_date(text: Column) -> Column:
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def as_timestamp(text: Column) -> Column:
    """A date and time in UTC, which is assumed without a zone; cut to microseconds."""
    local = regexp_replace(text, rf"(?:Z|{_OFFSET_PATTERN})\z", "").try_cast(
        "timestamp_ntz"
    )
    offset = regexp_extract(text, rf"{_OFFSET_PATTERN}\z", 0)
    ahead = (
        when(offset != "", offset)
        .otherwise("00:00")
        .try_cast("interval hour to minute")
    )
    return when(
        matches_fully(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?"),
        local - ahead,
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(matches_fully(text, pattern), text.try_cast(data_type))
