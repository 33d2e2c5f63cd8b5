"""Counters, statistics and histories over valid signals.

Signals have ``seq``, ``stock``, ``action``, ``reason`` and ``ts``. "Latest" always refers to arrival order
(the highest ``seq``), regardless of ``ts``. Only the exact actions BUY and SELL increment the buy and sell counters.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.rules import BUY, HOLD, SELL
from tickloom.functions.times import (
    FIVE_MINUTES,
    HOUR,
    micros,
    shift,
    utc_date,
    window_start,
)
from tickloom.operators.series import RunningAggregate, Series

STATE_SCHEMA = (
    "stock string, signal_count bigint, buy_count bigint, sell_count bigint, "
    "seq bigint, action string, reason string, ts timestamp"
)
STAT_COUNT_COLUMNS = ("total_signals", "buy_signals", "sell_signals")
_STATE_COUNT_COLUMNS = ("signal_count", "buy_count", "sell_count")


def _is_action(action: str) -> Column:
    return F.col("action") == action


def _sum_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def latest_signals(signals: DataFrame, order: str = "seq") -> DataFrame:
    """Return each stock's latest signal with all its columns, in batch or streaming mode."""
    latest = F.max_by(F.struct(*signals.columns), order).alias("signal")
    return signals.groupBy("stock").agg(latest).select("signal.*")


def count_signals(signals: DataFrame) -> DataFrame:
    """Count each stock's lifetime buy and sell signals, in batch or streaming mode."""
    return signals.groupBy("stock").agg(
        F.count_if(_is_action(BUY)).alias("buy_count"),
        F.count_if(_is_action(SELL)).alias("sell_count"),
    )


def to_state_rows(signals: DataFrame) -> DataFrame:
    """Convert each signal to a single-signal state row for ``combine_states``."""
    counts = (F.lit(1), _is_action(BUY), _is_action(SELL))
    return signals.withColumns(
        {
            name: count.cast("bigint")
            for name, count in zip(_STATE_COUNT_COLUMNS, counts)
        }
    )


def combine_states(states: DataFrame, order: str = "seq") -> DataFrame:
    """Merge states into one row per stock with summed counters and the latest signal, regardless of input order."""
    latest = [
        F.max_by(name, order).alias(name) for name in ("seq", "action", "reason", "ts")
    ]
    return states.groupBy("stock").agg(*_sum_columns(_STATE_COUNT_COLUMNS), *latest)


def in_lookback(now: Column, hours: int = 1) -> Column:
    """Return whether a signal is at most ``hours`` old. Signals timestamped after ``now`` are included."""
    return F.col("ts") >= shift(now, -hours * HOUR)


def _stats_aggregates(condition: Column, order: str = "seq") -> list[Column]:
    """Return aggregate expressions for the statistics of the signals that match ``condition``."""
    return [
        F.count_if(condition).alias("total_signals"),
        F.count_if(condition & _is_action(BUY)).alias("buy_signals"),
        F.count_if(condition & _is_action(SELL)).alias("sell_signals"),
        F.max_by("reason", F.when(condition, F.col(order))).alias("latest_reason"),
    ]


def _compute_partial_stats(signals: DataFrame, *keys: Column | str) -> DataFrame:
    return signals.groupBy(*keys).agg(
        *_stats_aggregates(F.lit(True)), F.max("seq").alias("latest_seq")
    )


def combine_stats(partial_stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial statistics of disjoint sets of signals, using ``latest_seq`` to select the latest reason."""
    return partial_stats.groupBy(*keys).agg(
        *_sum_columns(STAT_COUNT_COLUMNS),
        F.max_by("latest_reason", "latest_seq").alias("latest_reason"),
        F.max("latest_seq").alias("latest_seq"),
    )


def with_recent_stats(
    stocks: DataFrame,
    signals: DataFrame,
    now: Column,
    hours: int = 1,
    order: str = "seq",
) -> DataFrame:
    """Add the total, buy and sell counts and the latest reason over the last ``hours`` to each stock's row.

    Stocks with no recent signals are kept, with zero counts and a null reason.
    """
    recent = (
        signals.where(in_lookback(now, hours))
        .groupBy("stock")
        .agg(*_stats_aggregates(F.lit(True), order))
    )
    return stocks.join(recent, "stock", "left").fillna(0, list(STAT_COUNT_COLUMNS))


def signal_stats(signals: DataFrame, now: Column, hours: int = 1) -> DataFrame:
    """Apply ``with_recent_stats`` to every stock that has ever had a signal."""
    return with_recent_stats(signals.select("stock").distinct(), signals, now, hours)


def sliding_stats(
    signals: DataFrame, length: timedelta = HOUR, step: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute statistics per stock and sliding window by pre-aggregating each step, then merging the steps."""
    step_stats = _compute_partial_stats(
        signals, "stock", window_start("ts", step).alias("step_start")
    )
    window_starts = F.array(
        *(shift("step_start", -offset * step) for offset in range(length // step))
    )
    return combine_stats(
        step_stats.withColumn("window_start", F.explode(window_starts)),
        "stock",
        "window_start",
    )


def compute_hourly_stats(signals: DataFrame, hours: int = 1) -> DataFrame:
    """Compute ``signal_stats`` as of the end of each clock hour in which a signal was received."""
    # A signal counts from the first report after its arrival to the last one before it leaves the lookback window.
    first_report = shift(window_start("received_at", HOUR), HOUR).alias("first_report")
    last_report = shift(window_start("ts", HOUR), hours * HOUR).alias("last_report")
    partial_stats = materialize(
        _compute_partial_stats(signals, "stock", first_report, last_report)
    )
    report_times = partial_stats.select(F.col("first_report").alias("as_of")).distinct()
    final_report = partial_stats.agg(F.max("first_report")).scalar()

    def explode_hours(rows: DataFrame, until: Column) -> DataFrame:
        timestamps = F.sequence(
            F.unix_micros("first_report"), F.unix_micros("until"), F.lit(micros(HOUR))
        )
        return (
            rows.withColumn("until", until)
            .where(F.col("first_report") <= F.col("until"))
            .withColumn("as_of", F.explode(timestamps))
            .withColumn("as_of", F.timestamp_micros("as_of"))
        )

    stock_hours = explode_hours(
        partial_stats.groupBy("stock").agg(F.min("first_report").alias("first_report")),
        final_report,
    )
    hourly_stats = combine_stats(
        explode_hours(partial_stats, F.least("last_report", final_report)),
        "as_of",
        "stock",
    )
    return (
        stock_hours.join(report_times, "as_of", "left_semi")
        .join(hourly_stats, ["as_of", "stock"], "left")
        .select("as_of", "stock", *STAT_COUNT_COLUMNS, "latest_reason")
        .fillna(0, list(STAT_COUNT_COLUMNS))
    )


def build_signal_history(signals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every signal with its per-stock row number and running buy and sell counts, including that signal."""
    numbered = Series.of(signals, ["stock"], ["seq"]).with_running(
        entry_number=RunningAggregate("sum", F.lit(1)),
        buy_count=RunningAggregate("sum", _is_action(BUY).cast("int")),
        sell_count=RunningAggregate("sum", _is_action(SELL).cast("int")),
    )
    return numbered.to_frame().select(
        "seq",
        "stock",
        "entry_number",
        "action",
        "reason",
        "ts",
        "buy_count",
        "sell_count",
        *keep,
    )


def paginate_history(
    signals: DataFrame, now: Column, page_size: int = 100, hours: int = 1
) -> DataFrame:
    """Split each stock's history into pages of ``page_size`` entries, with a count of recent entries per page."""
    page_number = F.floor((F.col("entry_number") - 1) / page_size) + 1
    entries = F.sort_array(
        F.collect_list(
            F.struct("seq", F.struct("action", "reason", "ts").alias("entry"))
        )
    )
    return (
        build_signal_history(signals)
        .groupBy("stock", page_number.alias("page_number"))
        .agg(
            entries["entry"].alias("history"),
            F.count("*").cast("int").alias("entry_count"),
            F.count_if(in_lookback(now, hours)).cast("int").alias("recent_count"),
        )
    )


def _build_arrival_series(signals: DataFrame) -> Series:
    return Series.of(signals, ["stock"], ["seq"], lag={"previous_action": "action"})


def _is_action_change() -> Column:
    return ~F.col("action").eqNullSafe(F.col("previous_action"))


def filter_action_changes(signals: DataFrame) -> DataFrame:
    """Keep each stock's first signal and every signal whose action differs from ``previous_action``."""
    return _build_arrival_series(signals).where(_is_action_change()).to_frame()


def compute_signal_runs(signals: DataFrame) -> DataFrame:
    """Return one row per run of a stock's consecutive signals with the same action, with its validity interval."""
    run_starts = (
        _build_arrival_series(signals)
        .with_running(remaining=RunningAggregate("sum", F.lit(1), reverse=True))
        .where(_is_action_change())
        .stored()
        .with_running(
            following=RunningAggregate(
                "last",
                F.struct("remaining", "received_at"),
                reverse=True,
                inclusive=False,
            ),
            run_number=RunningAggregate("sum", F.lit(1)),
        )
    )
    return run_starts.to_frame().select(
        "stock",
        "run_number",
        "action",
        (F.col("remaining") - F.coalesce("following.remaining", F.lit(0))).alias(
            "signal_count"
        ),
        F.col("reason").alias("first_reason"),
        F.col("received_at").alias("valid_from"),
        F.col("following.received_at").alias("valid_to"),
    )


def roll_up_signals(signals: DataFrame) -> DataFrame:
    """Aggregate signal counts and the most frequent reason by date and stock, by date, by stock and in total."""
    count_columns = (*STAT_COUNT_COLUMNS, "hold_signals")
    base_counts = signals.groupBy(
        utc_date("ts").alias("signal_date"), "stock", "reason"
    ).agg(
        F.count("*").alias("total_signals"),
        *(
            F.count_if(_is_action(action)).alias(name)
            for action, name in zip((BUY, SELL, HOLD), count_columns[1:])
        ),
    )
    grouping_sets = [
        ["signal_date", "stock", "reason"],
        ["signal_date", "reason"],
        ["stock", "reason"],
        ["reason"],
    ]
    reason_counts = base_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *_sum_columns(count_columns)
    )
    has_date = F.col("signal_date").isNotNull()
    has_stock = F.col("stock").isNotNull()
    grain = (
        F.when(has_date & has_stock, "date_stock")
        .when(has_date, "date")
        .when(has_stock, "stock")
        .otherwise("total")
    )
    top_reason = F.min_by("reason", F.struct(-F.col("total_signals"), "reason"))
    return reason_counts.groupBy(grain.alias("grain"), "signal_date", "stock").agg(
        *_sum_columns(count_columns), top_reason.alias("top_reason")
    )
