"""Classify each stock's bars into calm, trending and turbulent regimes, and report signal performance in each."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.rules import direction
from tickloom.functions.times import FIVE_MINUTES, HOUR, shift
from tickloom.operators.asof import asof_join
from tickloom.operators.backtests import gain_aggregates, filter_trade_signals
from tickloom.operators.bars import (
    bar_window_spec,
    compute_bar_closes,
    trailing_window_spec,
    with_returns,
)
from tickloom.operators.context import with_forward_returns
from tickloom.operators.feeds import filter_in_range_ticks
from tickloom.operators.records import filter_valid_signals
from tickloom.schemas import WINDOW_KEY
from tickloom.sources.archive import read_table

CALM = "calm"
TRENDING = "trending"
TURBULENT = "turbulent"
UNCLASSIFIED = "unclassified"

# Even in a uniform market, a trend needs a net move of half its path, and turbulence twice the baseline volatility.
_MIN_THRESHOLDS = {"efficiency": 1 / 2, "agitation": 1 / 3}
# Each measure's adaptive threshold, in standard deviations above its mean.
_STDDEV_MULTIPLIERS = {"efficiency": 1.0, "agitation": 0.5}


def _is_trendless() -> Column:
    return F.abs("drift") < _MIN_THRESHOLDS["efficiency"] * F.col("volatility")


def label_regimes(returns: DataFrame, lookback: int = 8) -> DataFrame:
    """Label each bar with a ``regime`` based on its trailing ``lookback`` returns, without look-ahead.

    ``efficiency`` is the net move divided by the total path length. ``agitation`` compares the mean absolute return
    with a baseline from the stock's trendless bars so far, so that a volatile stock is not always turbulent.
    Thresholds for both are learned from all stocks' earlier bars. A bar is trending if its efficiency is high,
    otherwise turbulent if its agitation is high, and otherwise calm. Bars without enough returns are unclassified.
    """
    trailing_window = trailing_window_spec(lookback)
    volatility = F.col("volatility")
    log_volatility = F.when(_is_trendless(), F.log(volatility))
    # Use half a standard deviation below the mean, so that a long turbulent phase does not become the baseline.
    baseline = F.exp(
        F.avg(log_volatility).over(bar_window_spec())
        - F.stddev_pop(log_volatility).over(bar_window_spec()) / 2
    )
    measures = {
        "agitation": F.try_divide(volatility - baseline, volatility + baseline),
        "efficiency": F.try_divide(F.abs("drift"), volatility),
    }
    is_complete = F.count("bar_return").over(trailing_window) == lookback
    bars = materialize(
        returns.select(
            *WINDOW_KEY,
            F.when(is_complete, F.avg(F.abs("bar_return")).over(trailing_window)).alias(
                "volatility"
            ),
            F.avg("bar_return").over(trailing_window).alias("drift"),
        ).withColumns(measures)
    )
    regime = (
        F.when(volatility.isNull(), UNCLASSIFIED)
        .when(F.col("efficiency") >= F.col("efficiency_limit"), TRENDING)
        .when(F.col("agitation") >= F.col("agitation_limit"), TURBULENT)
        .otherwise(CALM)
    )
    bars_with_thresholds = bars.join(_compute_adaptive_thresholds(bars), "window_start")
    return bars_with_thresholds.select(
        *WINDOW_KEY, volatility, *measures, regime.alias("regime")
    )


def _compute_adaptive_thresholds(bars: DataFrame) -> DataFrame:
    """Compute each measure's threshold per window from all earlier bars, capped halfway between their mean and 1."""
    # This unpartitioned window only processes one row per 5-minute interval.
    history_window = Window.orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_threshold(name: str) -> Column:
        count, total, sum_squares = (
            F.sum(F.col(name)[power]).over(history_window) for power in range(3)
        )
        mean = total / count
        stddev = F.sqrt(F.greatest(sum_squares / count - mean**2, F.lit(0.0)))
        threshold = F.round(
            F.least(mean + _STDDEV_MULTIPLIERS[name] * stddev, (mean + 1) / 2), 6
        )
        return F.greatest(threshold, F.lit(_MIN_THRESHOLDS[name])).alias(
            f"{name}_limit"
        )

    moments = [
        F.array(*(F.sum(F.pow(name, power)) for power in range(3))).alias(name)
        for name in _MIN_THRESHOLDS
    ]
    bars = bars.withColumn("agitation", F.when(_is_trendless(), F.col("agitation")))
    return (
        bars.groupBy("window_start")
        .agg(*moments)
        .select("window_start", *map(build_threshold, _MIN_THRESHOLDS))
    )


def build_regime_report(
    regimes: DataFrame, signals: DataFrame, ticks: DataFrame, minutes: int = 15
) -> DataFrame:
    """Aggregate bar counts, phase counts and BUY/SELL signal gains per stock and regime.

    A signal takes the regime of its stock's last completed bar if that ended within the past hour, and is otherwise
    unclassified. Each is counted once: in ``signal_count`` if its gain can be priced, else in ``unpriced_signals``.
    """
    completed_bars = regimes.withColumns(
        {"ts": shift("window_start", FIVE_MINUTES), "seq": F.lit(0)}
    )
    trades = filter_trade_signals(signals).drop("reason")
    trades_with_regime = asof_join(
        trades, completed_bars, ["stock_symbol"], {"regime": "regime"}, max_age=HOUR
    )
    gains = (
        with_forward_returns(trades, ticks, [minutes])
        .join(trades_with_regime.select("seq", "regime").fillna(UNCLASSIFIED), "seq")
        .withColumn("gain", direction(F.col("action")) * F.col(f"return_{minutes}m"))
        .groupBy("stock_symbol", "regime")
        .agg(
            *gain_aggregates(),
            F.count_if(F.col("gain").isNull()).alias("unpriced_signals"),
        )
    )
    phases = (
        regimes.withColumn(
            "starts",
            ~F.col("regime").eqNullSafe(F.lag("regime").over(bar_window_spec())),
        )
        .groupBy("stock_symbol", "regime")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_if("starts").alias("phase_count"),
            F.avg("volatility").alias("mean_volatility"),
            F.avg("efficiency").alias("mean_efficiency"),
        )
    )
    count_columns = ["bar_count", "phase_count", "signal_count", "unpriced_signals"]
    return phases.join(gains, ["stock_symbol", "regime"], "full").fillna(
        0, count_columns
    )


def market_regimes(
    spark: SparkSession, data_dir: str, drop_bad_prints: bool = False
) -> DataFrame:
    """Report each stock's calm, trending and turbulent regimes, with the 15-minute gains of its signals in each.

    ``drop_bad_prints`` filters out ticks whose close is outside their own high-low range.
    """
    ticks = read_table(spark, data_dir, "ticks")
    ticks = filter_in_range_ticks(ticks) if drop_bad_prints else ticks
    signals = filter_valid_signals(read_table(spark, data_dir, "signal_posts"))
    return build_regime_report(
        materialize(label_regimes(with_returns(compute_bar_closes(ticks)))),
        signals,
        ticks,
    )
