"""Price bars: one row per symbol and tumbling window that contains ticks with a positive price.

Ticks are pre-aggregated into bars before the shuffle. Even for a hot symbol, the bar count is bounded by the time
range (about 105,000 five-minute bars a year), so downstream window functions can safely partition by symbol.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import first_by_event_time, last_by_event_time
from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import is_positive, positive_part
from tickloom.functions.times import DAY, FIVE_MINUTES, MINUTE, micros, window_start
from tickloom.operators.feeds import filter_positive_price_ticks


def bar_window_spec() -> WindowSpec:
    """Return a window spec over each symbol's bars in time order. Empty intervals have no bar and are skipped."""
    return Window.partitionBy("stock_symbol").orderBy("window_start")


def trailing_window_spec(num_bars: int) -> WindowSpec:
    """Return a window spec over the last ``num_bars`` bars, including the current one."""
    return bar_window_spec().rowsBetween(1 - num_bars, Window.currentRow)


def bar_key(window: timedelta = FIVE_MINUTES) -> list[Column]:
    """Return the columns that group a feed's rows by symbol and tumbling window."""
    return [F.col("stock_symbol"), window_start("ts", window).alias("window_start")]


def traded_volume() -> Column:
    """Return an aggregate expression that sums the positive volumes as ``volume``."""
    return F.sum(positive_part("volume")).alias("volume")


def compute_bar_closes(ticks: DataFrame, window: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute each bar's ``closing_price`` from its last tick."""
    return (
        filter_positive_price_ticks(ticks)
        .groupBy(*bar_key(window))
        .agg(last_by_event_time("closing_price").alias("closing_price"))
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``bar_return``, the log return from the symbol's previous bar; null for its first bar."""
    close = F.col("closing_price")
    return bars.withColumn(
        "bar_return", log_return(F.lag(close).over(bar_window_spec()), close)
    )


def bar_returns(ticks: DataFrame, window: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute ``bar_return`` for each bar, dropping bars where it is null."""
    return (
        with_returns(compute_bar_closes(ticks, window))
        .where(F.col("bar_return").isNotNull())
        .drop("closing_price")
    )


def build_ohlcv_bars(
    ticks: DataFrame, bar_minutes: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Build OHLCV bars with volume-weighted average price (VWAP) for several bar sizes.

    A tick's open, high or low falls back to its close if it is not a positive number. The ticks are scanned once
    to build one-minute bars, which are then rolled up to each size.
    """

    def price_or_close(name: str) -> Column:
        return F.when(is_positive(name), F.col(name)).otherwise(F.col("closing_price"))

    minute_bars = (
        filter_positive_price_ticks(ticks)
        .groupBy("stock_symbol", window_start("ts", MINUTE).alias("minute"))
        .agg(
            first_by_event_time(price_or_close("opening_price")).alias("opening_price"),
            F.max(price_or_close("high")).alias("high"),
            F.min(price_or_close("low")).alias("low"),
            last_by_event_time("closing_price").alias("closing_price"),
            traded_volume(),
            F.sum(positive_part("volume") * F.col("closing_price")).alias("turnover"),
            F.count("*").alias("tick_count"),
        )
    )
    rollup_keys = [
        F.struct(
            F.lit(size).alias("bar_minutes"),
            window_start("minute", size * MINUTE).alias("window_start"),
        )
        for size in bar_minutes
    ]
    return (
        minute_bars.select("*", F.inline(F.array(*rollup_keys)))
        .groupBy("stock_symbol", "bar_minutes", "window_start")
        .agg(
            F.min_by("opening_price", "minute").alias("opening_price"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("closing_price", "minute").alias("closing_price"),
            F.sum("volume").alias("volume"),
            F.try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def forward_fill_gaps(bars: DataFrame, window: timedelta = FIVE_MINUTES) -> DataFrame:
    """Forward-fill each bar's close across empty windows up to the symbol's next bar on the same UTC day."""
    start = F.col("window_start")
    next_start = F.lead("window_start").over(bar_window_spec())
    is_same_day = window_start(next_start, DAY) == window_start(start, DAY)
    windows_to_next = (
        (F.unix_micros(next_start) - F.unix_micros(start)) / micros(window)
    ).cast("int")
    filled_start = F.timestamp_micros(
        F.unix_micros(start) + F.col("stale_windows").cast("bigint") * micros(window)
    )
    return (
        bars.withColumn(
            "empty_windows", F.when(is_same_day, windows_to_next - 1).otherwise(0)
        )
        .withColumn("stale_windows", F.explode(F.sequence(F.lit(0), "empty_windows")))
        .select(
            "stock_symbol",
            filled_start.alias("window_start"),
            "closing_price",
            "stale_windows",
        )
    )
