"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maximum difference between event time and arrival time that streaming jobs accept.
ALLOWED_DELAY = timedelta(seconds=120)
# Wire timestamps beyond this (the year 2096) are invalid, usually milliseconds sent as seconds.
MAX_EPOCH_SECONDS = 4e9


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks and time windows."""
    return f"{micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros))


def shift(ts: ColumnOrName, offset: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(offset))


def window_start(ts: ColumnOrName, duration: timedelta = FIVE_MINUTES) -> Column:
    """Return the start of the epoch-aligned tumbling window ``[start, end)`` that contains ``ts``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(duration)))
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Return a timestamp's calendar date in UTC."""
    return F.date_from_unix_date(
        (F.unix_micros(window_start(ts, DAY)) / micros(DAY)).cast("int")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest microsecond, or null if out of range."""
    return F.when(
        seconds.between(0, MAX_EPOCH_SECONDS),
        F.timestamp_micros(F.floor(seconds * 1e6 + 0.5)),
    )


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, using a decimal to preserve microsecond precision."""
    return (F.unix_micros(ts).cast("decimal(19,0)") / 1_000_000).cast("decimal(19,6)")


def too_late(delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a row arrived more than ``delay`` after its event time."""
    return F.col("ts") < shift("received_at", -delay)


def too_early(delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a row's event time is more than ``delay`` after its arrival time."""
    return F.col("ts") > shift("received_at", delay)


def on_time(delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a row's event time is within ``delay`` of its arrival time."""
    return ~too_late(delay) & ~too_early(delay)
