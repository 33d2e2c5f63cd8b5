"""Backtests for trading signals and rule thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import exceeds
from tickloom.functions.rules import BUY, SELL, direction
from tickloom.operators.asof import asof_join
from tickloom.operators.bars import bar_window_spec
from tickloom.operators.context import with_forward_returns
from tickloom.operators.feeds import filter_positive_price_ticks
from tickloom.operators.indicators import window_indicators
from tickloom.operators.series import RunningAggregate, Series


def filter_trade_signals(signals: DataFrame) -> DataFrame:
    """Return the BUY and SELL signals, with ``stock`` renamed to ``stock_symbol`` to match the feeds."""
    trades = signals.where(F.col("action").isin(BUY, SELL))
    return trades.select(
        "seq", F.col("stock").alias("stock_symbol"), "ts", "action", "reason"
    )


def gain_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, hit rate (fraction above zero) and mean of ``gain``."""
    return [
        F.count("gain").alias("signal_count"),
        F.avg((F.col("gain") > 0).cast("int")).alias("hit_rate"),
        F.avg("gain").alias("mean_gain"),
    ]


def next_bar_return() -> Column:
    """Compute the close-to-close log return to the symbol's next bar; null for its last bar."""
    return log_return(
        F.col("closing_price"), F.lead("closing_price").over(bar_window_spec())
    )


def compute_hit_rates(
    signals: DataFrame, ticks: DataFrame, minutes: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Compute the hit rate and mean return in the signalled direction per action, reason and horizon."""
    sign = direction(F.col("action"))
    gains = [
        F.struct(
            F.lit(m).alias("horizon_minutes"),
            (sign * F.col(f"return_{m}m")).alias("gain"),
        )
        for m in minutes
    ]
    return (
        with_forward_returns(filter_trade_signals(signals), ticks, minutes)
        .select("action", "reason", F.inline(F.array(*gains)))
        .where(F.col("gain").isNotNull())
        .groupBy("action", "reason", "horizon_minutes")
        .agg(*gain_aggregates())
    )


def compute_round_trips(signals: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the positions opened and closed by the signals, using the latest price as of each signal.

    BUY opens a position unless one is open, and SELL closes it. Every SELL therefore ends a segment of signals,
    and a segment contains a trade if and only if it has a BUY, so no position state needs to be tracked.
    """
    priced_signals = asof_join(
        filter_trade_signals(signals).drop("reason"),
        filter_positive_price_ticks(ticks),
        ["stock_symbol"],
        {"price": "closing_price"},
    )
    priced_signals = materialize(priced_signals.where(F.col("price").isNotNull()))
    is_sell = F.col("action") == SELL
    buy_ordinal = F.when(~is_sell, F.col("ordinal"))
    return (
        Series.of(priced_signals, ["stock_symbol"], ["ts", "seq"])
        .with_ordinal("ordinal")
        .with_running(
            stretch=RunningAggregate("sum", F.when(is_sell, 1), inclusive=False)
        )
        .to_frame()
        .groupBy(F.col("stock_symbol").alias("stock"), "stretch")
        .agg(
            *(
                F.min_by(name, buy_ordinal).alias(f"entry_{name}")
                for name in ("seq", "price")
            ),
            *(
                F.max(F.when(is_sell, F.col(name))).alias(f"exit_{name}")
                for name in ("seq", "price")
            ),
        )
        .where(F.col("entry_seq").isNotNull())
        .withColumn("trade_return", F.col("exit_price") / F.col("entry_price") - 1)
        .drop("stretch")
    )


def sweep_rsi_thresholds(
    ticks: DataFrame,
    oversold: Sequence[int] = (10, 20, 30, 40),
    overbought: Sequence[int] = (60, 70, 80, 90),
) -> DataFrame:
    """Compute the RSI rule's buy and sell counts and next-bar performance for each pair of thresholds.

    Buys depend only on the oversold threshold and sells only on the overbought one, so each threshold is
    aggregated once and the grid is expanded from the resulting single row.
    """

    def aggregate_signals(is_triggered: Column, gain: Column) -> Column:
        return F.struct(
            F.count_if(is_triggered).alias("count"),
            F.count_if(is_triggered & (gain > 0)).alias("hits"),
            F.sum(F.when(is_triggered, gain).otherwise(0.0)).alias("gain"),
        )

    def build_grid_row(low: int, high: int) -> Column:
        buy_stats = F.col(f"below_{low}")
        sell_stats = F.col(f"above_{high}")
        trade_count = buy_stats["count"] + sell_stats["count"]
        return F.struct(
            F.lit(low).alias("oversold"),
            F.lit(high).alias("overbought"),
            buy_stats["count"].alias("buy_count"),
            sell_stats["count"].alias("sell_count"),
            F.try_divide(buy_stats["hits"] + sell_stats["hits"], trade_count).alias(
                "hit_rate"
            ),
            F.try_divide(buy_stats["gain"] + sell_stats["gain"], trade_count).alias(
                "mean_gain"
            ),
        )

    rsi, next_return = F.col("rsi"), F.col("move")
    return (
        window_indicators(filter_positive_price_ticks(ticks))
        .withColumn("move", next_bar_return())
        .where(next_return.isNotNull())
        .agg(
            *(
                aggregate_signals(exceeds(low, rsi), next_return).alias(f"below_{low}")
                for low in oversold
            ),
            *(
                aggregate_signals(exceeds(rsi, high), -next_return).alias(
                    f"above_{high}"
                )
                for high in overbought
            ),
        )
        .select(
            F.inline(
                F.array(
                    *(
                        build_grid_row(low, high)
                        for low, high in product(oversold, overbought)
                    )
                )
            )
        )
    )
