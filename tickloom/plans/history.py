"""Statistics and histories of the posted signals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import history
from tickloom.operators.records import SIGNAL_FIELDS, filter_valid_signals
from tickloom.sources.archive import last_arrival, read_table
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import split_into_daily_loads
from tickloom.sources.tables import MergeTable


class SignalStateStore:
    """State table with one row per stock, holding its lifetime counts and its latest signal by ``order``.

    Each load is merged incrementally without rereading earlier signals. Loads can be applied in any order.
    """

    def __init__(self, spark: SparkSession, output: str, order: str = "seq"):
        self.order = order
        self.table = MergeTable(spark, f"{output}/states", history.STATE_SCHEMA)

    def apply(self, signals: DataFrame, load_id: str) -> None:
        """Merge one load of valid signals into the state, skipping it if already applied."""
        self.table.accumulate(
            history.to_state_rows(signals),
            load_id,
            lambda df: history.combine_states(df, self.order),
        )


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_signals(read_table(spark, data_dir, "signal_posts"))


def _resolve_as_of_time(
    spark: SparkSession, data_dir: str, now: datetime | None
) -> Column:
    return (
        F.lit(now) if now else last_arrival(read_table(spark, data_dir, "signal_posts"))
    )


def signal_stats(
    spark: SparkSession, data_dir: str, hours: int = 1, now: datetime | None = None
) -> DataFrame:
    """Return each stock's total, buy and sell counts and latest reason over the lookback window.

    The window starts ``hours`` before ``now``, which defaults to the latest arrival time.
    """
    return history.signal_stats(
        _load_signals(spark, data_dir), _resolve_as_of_time(spark, data_dir, now), hours
    )


def recent_signals(
    spark: SparkSession, data_dir: str, hours: int = 1, now: datetime | None = None
) -> DataFrame:
    """Return the individual signals that ``signal_stats`` aggregates."""
    is_recent = history.in_lookback(_resolve_as_of_time(spark, data_dir, now), hours)
    return _load_signals(spark, data_dir).where(is_recent).select("seq", *SIGNAL_FIELDS)


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's lifetime buy and sell counts."""
    return history.count_signals(_load_signals(spark, data_dir))


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest signal by arrival order."""
    return history.latest_signals(_load_signals(spark, data_dir).drop("received_at"))


def signal_stats_backfill(
    spark: SparkSession, data_dir: str, hours: int = 1
) -> DataFrame:
    """Backfill point-in-time signal statistics as of the end of each hour."""
    return history.compute_hourly_stats(_load_signals(spark, data_dir), hours)


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's signals numbered in arrival order, with running buy and sell counts."""
    return history.build_signal_history(_load_signals(spark, data_dir))


def signal_history_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 100,
    now: datetime | None = None,
) -> DataFrame:
    """Paginate each stock's history into arrays of at most ``page_size`` signals."""
    return history.paginate_history(
        _load_signals(spark, data_dir),
        _resolve_as_of_time(spark, data_dir, now),
        page_size,
    )


def signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's consecutive signals with the same action into runs with validity intervals."""
    return history.compute_signal_runs(_load_signals(spark, data_dir))


def signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals by day and stock, with subtotals and a grand total."""
    return history.roll_up_signals(_load_signals(spark, data_dir))


def signal_state_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the state table of each stock's counts and latest signal incrementally from daily loads."""
    output = output or create_temp_folder(spark)
    store = SignalStateStore(spark, output)
    for signals, load_date in split_into_daily_loads(
        _load_signals(spark, data_dir), output
    ):
        store.apply(signals, load_date)
    return store.table.read()
