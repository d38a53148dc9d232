"""Date and time functions for timezone-naive (``TIMESTAMP_NTZ``) UTC timestamps.

Spark formats and truncates these timestamps via the session time zone, which shifts values that
fall in a daylight saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.functions.text import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Crawler timestamp formats: ISO 8601 with Z, ISO 8601 with an offset, and space-separated with a compact offset.
_CAPTURE_TIME_PATTERN = rf"^{_DATE_PATTERN}(T{_TIME_PATTERN}(Z|[+-][0-9]{{2}}:[0-5][0-9])| {_TIME_PATTERN}[+-][0-9]{{2}}[0-5][0-9])\z"
_MAX_OFFSET_MINUTES = 18 * 60


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month. Much cheaper to group by than :func:`format_month`."""
    return F.trunc(day_of(timestamp), "month")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(day_of(timestamp).cast("string"), 1, 7)


def monday_at_or_after(timestamp: ColumnOrName) -> Column:
    """Return the date of the first Monday 00:00 at or after the timestamp."""
    return F.next_day(
        day_of(as_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")), "Monday"
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def _format_to_seconds(timestamp: ColumnOrName) -> Column:
    return F.substring(as_column(timestamp).cast("string"), 1, 19)


def file_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for snapshot file names."""
    return F.translate(_format_to_seconds(timestamp), " -:", "_")


def parse_file_stamp(text: ColumnOrName) -> Column:
    """Parse the output of :func:`file_stamp`; null if it is not a valid date and time."""
    timestamp_str = F.regexp_replace(
        text, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(
        timestamp_str != as_column(text), timestamp_str.try_cast("timestamp_ntz")
    )


def format_capture_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with a ``Z`` suffix."""
    return F.concat(F.translate(_format_to_seconds(timestamp), " ", "T"), F.lit("Z"))


def parse_capture_time(text: ColumnOrName) -> Column:
    """Parse a crawler timestamp and convert it to UTC; null if it is invalid or in an unsupported format."""
    text = as_column(text)
    offset_hhmm = F.translate(F.substring(text, 20, 6), "Z:", "0").try_cast("int")
    offset_minutes = (offset_hhmm / 100).cast("int") * 60 + offset_hhmm % 100
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    is_valid = text.rlike(_CAPTURE_TIME_PATTERN) & (
        F.abs(offset_minutes) <= _MAX_OFFSET_MINUTES
    )
    return F.when(is_valid, local_time - F.make_dt_interval(mins=offset_minutes))
