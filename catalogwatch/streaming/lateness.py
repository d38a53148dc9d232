"""Event-time helpers, with optional watermarks that bound state at the cost of dropping late rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.times import epoch_micros


def with_event_time(
    stream_df: DataFrame, column: str, max_delay: str | None, name: str = "event_time"
) -> DataFrame:
    """Add a copy of the UTC ``TIMESTAMP_NTZ`` ``column`` as the ``TIMESTAMP`` type that watermarks require.

    With a ``max_delay`` such as ``"3 days"``, rows behind the watermark may be dropped and their state
    is evicted. Without one, every row is processed and state is kept indefinitely.
    """
    timestamped_df = stream_df.withColumn(
        name, F.timestamp_micros(epoch_micros(column))
    )
    return (
        timestamped_df
        if max_delay is None
        else timestamped_df.withWatermark(name, max_delay)
    )


def window_start() -> Column:
    """Return the start of an event-time ``window`` as a UTC ``TIMESTAMP_NTZ``."""
    return F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(window.start))"
    )
