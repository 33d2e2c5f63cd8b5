"""Per-stock return and risk metrics computed from raw ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.columns import first_by_event_time, last_by_event_time
from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import approximate_percentiles
from tickloom.functions.times import DAY, HOUR, utc_date, window_start
from tickloom.operators.bars import traded_volume
from tickloom.operators.feeds import (
    PRICE_COLUMNS,
    filter_positive_price_ticks,
    build_tick_series,
)
from tickloom.operators.series import RunningAggregate, Series


def compute_daily_performance(ticks: DataFrame) -> DataFrame:
    """Compute tick count, volume, close, close-to-close return and realized volatility per symbol and UTC date.

    Realized volatility is the square root of the sum of squared intraday log returns, excluding the overnight return.
    """
    close = F.col("closing_price")
    tick_return = log_return(F.col("previous_close"), close)
    squared_return = F.when(
        F.col("previous_ts") >= window_start("ts", DAY), tick_return * tick_return
    ).otherwise(0.0)
    daily_stats = (
        build_tick_series(filter_positive_price_ticks(ticks))
        .with_ordinal("ordinal")
        .to_frame()
        .groupBy("stock_symbol", utc_date("ts").alias("trade_date"))
        .agg(
            F.count("*").alias("tick_count"),
            traded_volume(),
            F.max_by(close, "ordinal").alias("closing_price"),
            F.sqrt(F.sum(squared_return)).alias("realized_volatility"),
        )
    )
    day_return = (
        close
        / F.lag(close).over(Window.partitionBy("stock_symbol").orderBy("trade_date"))
        - 1
    )
    return daily_stats.select(
        *daily_stats.columns[:-1], day_return.alias("day_return"), "realized_volatility"
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery timestamps."""
    prices = filter_positive_price_ticks(ticks).select(*PRICE_COLUMNS)
    close = F.col("closing_price")
    peak = F.col("peak")
    sort_key = F.struct("ts", "seq")
    depth = 1 - close / peak
    troughs = materialize(
        Series.of(prices, ["stock_symbol"], ["ts", "seq"])
        .with_running(peak=RunningAggregate("max", close))
        .to_frame()
        .groupBy("stock_symbol")
        # Break ties between equal drawdowns by taking the earliest trough.
        .agg(
            F.max(depth).alias("max_drawdown"),
            F.min(F.struct(-depth, sort_key.alias("trough"), peak)).alias("worst"),
        )
        .select("stock_symbol", "max_drawdown", "worst.trough", "worst.peak")
    )
    drawdown_times = (
        prices.join(troughs.where(F.col("max_drawdown") > 0), "stock_symbol")
        .where(close >= peak)
        .groupBy("stock_symbol")
        .agg(
            F.min("ts").alias("peak_ts"),
            F.min("trough.ts").alias("trough_ts"),
            F.min(F.when(sort_key > F.col("trough"), F.col("ts"))).alias(
                "recovered_ts"
            ),
        )
    )
    return troughs.select("stock_symbol", "max_drawdown").join(
        drawdown_times, "stock_symbol", "left"
    )


def find_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers per UTC hour, ranked by the return from first to last close."""
    hour_return = F.col("hour_return")
    rank_window = Window.partitionBy("hour_start", "direction").orderBy(
        F.abs(hour_return).desc(), "stock_symbol"
    )
    return (
        filter_positive_price_ticks(ticks)
        .groupBy("stock_symbol", window_start("ts", HOUR).alias("hour_start"))
        .agg(
            (
                last_by_event_time("closing_price")
                / first_by_event_time("closing_price")
                - 1
            ).alias("hour_return")
        )
        .where(hour_return != 0)
        .withColumn("direction", F.when(hour_return > 0, "gainer").otherwise("loser"))
        .select(
            "hour_start",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "stock_symbol",
            hour_return,
        )
        .where(F.col("place") <= top_n)
    )


def estimate_return_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each symbol's tick-to-tick returns using sketches that merge across slices."""
    returns = (
        build_tick_series(filter_positive_price_ticks(ticks))
        .to_frame()
        .where(F.col("previous_close").isNotNull())
        .select(
            "stock_symbol",
            (F.col("closing_price") / F.col("previous_close") - 1).alias("tick_return"),
        )
    )
    return returns.groupBy("stock_symbol").agg(
        F.count("*").alias("return_count"),
        *approximate_percentiles("tick_return", percentiles)
    )
