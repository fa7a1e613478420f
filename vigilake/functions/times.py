"""Parsing and bucketing of TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIME_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
_PLAIN_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_PLAIN_TIME_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp or date as TIMESTAMP_NTZ, or return null if it is invalid.

    Fractional seconds and the UTC offset are discarded.
    """
    local_time = F.substring(text, 1, _PLAIN_TIME_LENGTH)
    return F.when(text.rlike(_ISO_TIME_PATTERN), local_time.try_cast("timestamp_ntz"))


def parse_plain_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly as YYYY-MM-DD HH:MM:SS, or return null."""
    return F.when(text.rlike(_PLAIN_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_plain_time(timestamp: Column) -> Column:
    return F.substring(timestamp.cast("string"), 1, _PLAIN_TIME_LENGTH)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr(_MICROSECOND) * F.unix_micros(timestamp)


def interval_seconds(seconds: int) -> Column:
    """Build an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def to_micros(timestamp: Column) -> Column:
    """Return microseconds since 0001-01-01, for exact timestamp arithmetic and ordering."""
    return F.call_function("div", timestamp - F.expr(_ORIGIN), F.expr(_MICROSECOND))


def time_bucket_index(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`.

    Bucket 0 starts at midnight on 0001-01-01.
    """
    return F.call_function(
        "div", timestamp - F.expr(_ORIGIN), interval_seconds(width_seconds)
    )


def time_bucket_start(timestamp: Column, width_seconds: int) -> Column:
    """Return the start of the time bucket that contains `timestamp`."""
    return F.expr(_ORIGIN) + interval_seconds(width_seconds) * time_bucket_index(
        timestamp, width_seconds
    )
