"""Helpers for column conversion and event-time aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_by_event_time(value: ColumnOrName) -> Column:
    """Return the value from the earliest row in a group, ordered by ``(ts, seq)``."""
    return F.min_by(value, F.struct("ts", "seq"))


def last_by_event_time(value: ColumnOrName) -> Column:
    """Return the value from the latest row in a group, ordered by ``(ts, seq)``."""
    return F.max_by(value, F.struct("ts", "seq"))
