"""Moving average, EMA and RSI, per tick and per tumbling window.

These functions expect pre-filtered ticks, usually from ``feeds.filter_usable_ticks``. Price changes are
measured from the symbol's previous tick regardless of its age, so they cross window boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import (
    DEFAULT_PERIOD,
    one_step_ema,
    relative_strength_index,
)
from tickloom.functions.numbers import positive_part
from tickloom.functions.times import FIVE_MINUTES, shift, window_start
from tickloom.operators.feeds import PRICE_COLUMNS, build_tick_series
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.smoothing import ema_gap, with_decayed_sums
from tickloom.schemas import WINDOW_KEY

# Optional input column. When set on a symbol's first tick, the recursive EMA resumes from that value.
KNOWN_EMA = "known_ema"


def price_change() -> Column:
    """Return ``closing_price`` minus ``previous_close``."""
    return F.col("closing_price") - F.col("previous_close")


def compute_price_changes(ticks: DataFrame) -> DataFrame:
    """Return each tick with its previous close, price change, gain and loss."""
    return (
        build_tick_series(ticks)
        .to_frame()
        .select(
            *PRICE_COLUMNS,
            "previous_close",
            price_change().alias("price_change"),
            positive_part(price_change()).alias("gain"),
            positive_part(-price_change()).alias("loss"),
        )
    )


def _with_ema(
    series: Series, keep_cols: Sequence[str], period: int, recursive: bool
) -> DataFrame:
    close = F.col("closing_price")
    if recursive:
        step, decay = ema_gap(price_change(), period)
        if KNOWN_EMA in series.rows.columns:
            step = F.coalesce(F.col(KNOWN_EMA) - close, step)
        gaps = with_decayed_sums(series, {"gap": (step, decay)}, keep_cols)
        return gaps.select(*keep_cols, (close + F.col("gap")).alias("ema"))
    return series.rows.select(
        *keep_cols, one_step_ema(close, F.col("previous_close"), period).alias("ema")
    )


def compute_tick_emas(
    ticks: DataFrame, period: int = DEFAULT_PERIOD, recursive: bool = False
) -> DataFrame:
    """Compute each tick's ``ema``, seeded with the symbol's first close and never reset.

    The one-step EMA, which the signal rules use by default, is a weighted average of the close and the previous
    close. The recursive variant is the standard EMA, which uses the previous EMA instead of the previous close.
    """
    return _with_ema(build_tick_series(ticks), PRICE_COLUMNS, period, recursive).drop(
        "closing_price"
    )


def moving_average(ticks: DataFrame, window: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute the tick count and mean close per symbol and window. Supports batch and streaming input."""
    return (
        ticks.groupBy("stock_symbol", window_start("ts", window).alias("window_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.avg("closing_price").alias("moving_average"),
        )
        .select(
            *WINDOW_KEY,
            shift("window_start", window).alias("window_end"),
            "tick_count",
            "moving_average",
        )
    )


def window_indicators(
    ticks: DataFrame,
    window: timedelta = FIVE_MINUTES,
    period: int = DEFAULT_PERIOD,
    recursive: bool = False,
) -> DataFrame:
    """Compute all indicators per symbol and window with a single shuffle of the ticks.

    The result includes ``tick_count``, ``moving_average``, ``avg_gain``, ``avg_loss``, ``rs`` and ``rsi``, plus
    ``ema``, ``previous_close`` and every input column from the window's last tick. A null close interrupts the
    series: neither that row nor the next has a price change.
    """
    series = build_tick_series(ticks).with_ordinal("ordinal")
    ticks_with_ema = _with_ema(
        series, [*ticks.columns, "previous_close", "ordinal"], period, recursive
    )
    last_tick_cols = [
        name
        for name in ticks_with_ema.columns
        if name not in ("stock_symbol", "ordinal")
    ]
    return (
        ticks_with_ema.groupBy(
            "stock_symbol", window_start("ts", window).alias("window_start")
        )
        .agg(
            F.count("*").alias("tick_count"),
            F.avg("closing_price").alias("moving_average"),
            F.avg(positive_part(price_change())).alias("avg_gain"),
            F.avg(positive_part(-price_change())).alias("avg_loss"),
            *(F.max_by(name, "ordinal").alias(name) for name in last_tick_cols),
        )
        .withColumns(
            {
                "window_end": shift("window_start", window),
                "rs": F.try_divide("avg_gain", "avg_loss"),
                "rsi": relative_strength_index(F.col("avg_gain"), F.col("avg_loss")),
            }
        )
    )


def join_indicators(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two per-window tables on symbol and window."""
    return left.join(right, WINDOW_KEY, "left")


def compute_indicator_revisions(
    ticks: DataFrame, delay: timedelta, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compare the final indicators with those computed only from ticks that arrived within ``delay``."""
    live_indicators = window_indicators(
        ticks.where(F.col("received_at") <= shift("ts", delay)), window
    ).select(
        *WINDOW_KEY,
        *(
            F.col(name).alias(f"live_{name}")
            for name in ("moving_average", "rsi", "tick_count")
        ),
    )
    late_count = F.col("tick_count") - F.coalesce("live_tick_count", F.lit(0))
    return join_indicators(window_indicators(ticks, window), live_indicators).select(
        *WINDOW_KEY,
        "moving_average",
        "rsi",
        "live_moving_average",
        "live_rsi",
        late_count.alias("late_count"),
    )


def trailing_average(ticks: DataFrame, span: timedelta = FIVE_MINUTES) -> DataFrame:
    """For each tick, compute the count and mean close of its symbol's ticks in ``(ts - span, ts]``.

    A range frame would re-aggregate the whole span for every tick. Instead, the span is split at the start of
    the tick's tumbling window into closes added since then and earlier closes that have yet to expire within
    that window. Both parts are running sums with no subtraction, so an extreme close cannot cause precision
    loss in spans that do not contain it.
    """
    add_role, expire_role, query_role = range(3)
    tick_events = F.array(
        *(
            F.struct(ts.alias("ts"), F.lit(role).alias("role"))
            for ts, role in (
                (F.col("ts"), add_role),
                (shift("ts", span), expire_role),
                (F.col("ts"), query_role),
            )
        )
    )
    events = ticks.select("seq", "stock_symbol", "closing_price", F.inline(tick_events))
    events = events.withColumn("window_start", window_start("ts", span))
    is_addition = F.col("role") == add_role
    is_expiry = F.col("role") == expire_role
    running_sums = Series.of(events, WINDOW_KEY, ["ts", "role", "seq"]).with_running(
        new_count=RunningAggregate("sum", F.when(is_addition, 1)),
        new_sum=RunningAggregate("sum", F.when(is_addition, F.col("closing_price"))),
        old_count=RunningAggregate("sum", F.when(is_expiry, 1), reverse=True),
        old_sum=RunningAggregate(
            "sum", F.when(is_expiry, F.col("closing_price")), reverse=True
        ),
    )
    tick_count = F.col("new_count") + F.col("old_count")
    mean_close = (F.col("new_sum") + F.col("old_sum")) / tick_count
    return (
        running_sums.to_frame()
        .where(F.col("role") == query_role)
        .select(
            "seq",
            "stock_symbol",
            "ts",
            tick_count.alias("tick_count"),
            mean_close.alias("trailing_average"),
        )
    )
