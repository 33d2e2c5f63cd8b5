"""Standard technical indicators, computed on bar closes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import DEFAULT_PERIOD, relative_strength_index
from tickloom.functions.numbers import exceeds, positive_part
from tickloom.operators.bars import bar_window_spec, trailing_window_spec
from tickloom.operators.series import Series
from tickloom.operators.smoothing import DecayedSums, ema_gap, with_decayed_sums
from tickloom.schemas import WINDOW_KEY


def _change(name: str) -> Column:
    return F.col(name) - F.lag(name).over(bar_window_spec())


def _smooth(bars: DataFrame, sums: DecayedSums) -> DataFrame:
    passthrough_columns = [name for name in bars.columns if name not in sums]
    return with_decayed_sums(
        Series.uncut(bars, ["stock_symbol"], ["window_start"]),
        sums,
        passthrough_columns,
    )


def _with_columns_after_warmup(
    bars: DataFrame, min_periods: int, columns: dict[str, Column]
) -> DataFrame:
    """Add window columns, then drop each symbol's first ``min_periods - 1`` bars as warm-up."""
    numbered = bars.withColumns(
        {**columns, "bar_number": F.row_number().over(bar_window_spec())}
    )
    return numbered.where(F.col("bar_number") >= min_periods)


def compute_volatility_bands(
    bars: DataFrame, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over the last ``period`` closes and label each close as above, below or inside."""
    close = F.col("closing_price")
    middle = F.col("middle_band")
    width = F.col("width")
    rolling_stats = {
        "middle_band": F.avg(close).over(trailing_window_spec(period)),
        "width": num_std * F.stddev_pop(close).over(trailing_window_spec(period)),
    }
    side = F.when(exceeds(close, middle + width), "above").when(
        exceeds(middle - width, close), "below"
    )
    return _with_columns_after_warmup(bars, period, rolling_stats).select(
        *WINDOW_KEY,
        close,
        middle,
        (middle + width).alias("upper_band"),
        (middle - width).alias("lower_band"),
        side.otherwise("inside").alias("band_side"),
    )


def detect_average_crossovers(
    bars: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Return the bars where the fast moving average crosses the slow one. Equality alone is not a crossover."""
    averages = {
        "fast_average": F.avg("closing_price").over(trailing_window_spec(fast)),
        "slow_average": F.avg("closing_price").over(trailing_window_spec(slow)),
    }
    fast_average, slow_average = map(F.col, averages)
    side = F.when(exceeds(fast_average, slow_average), "up").when(
        exceeds(slow_average, fast_average), "down"
    )
    preceding_bars = bar_window_spec().rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_columns_after_warmup(bars, slow, averages)
        .withColumn("direction", side)
        .withColumn(
            "earlier_side", F.last("direction", ignorenulls=True).over(preceding_bars)
        )
        .where(F.col("direction") != F.col("earlier_side"))
        .select(*WINDOW_KEY, "direction", *averages)
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and its EMA (the signal line)."""
    change = _change("closing_price")
    close = F.col("closing_price")
    emas = _smooth(
        bars, {"fast_gap": ema_gap(change, fast), "slow_gap": ema_gap(change, slow)}
    ).select(
        *WINDOW_KEY,
        (close + F.col("fast_gap")).alias("fast_ema"),
        (close + F.col("slow_gap")).alias("slow_ema"),
        (F.col("fast_gap") - F.col("slow_gap")).alias("macd"),
    )
    return _smooth(emas, {"gap": ema_gap(_change("macd"), signal)}).select(
        *emas.columns, (F.col("macd") + F.col("gap")).alias("signal_line")
    )


def compute_smoothed_rsi(bars: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Compute Wilder's RSI, seeding the smoothed gains and losses with simple means over ``period`` changes."""

    def smoothing_term(change: Column) -> Column:
        is_seed = F.row_number().over(bar_window_spec()) == period + 1
        return F.when(
            is_seed, F.avg(change).over(trailing_window_spec(period))
        ).otherwise(change / period)

    terms = {
        "gain": smoothing_term(positive_part("change")),
        "loss": smoothing_term(positive_part(-F.col("change"))),
    }
    changes = _with_columns_after_warmup(
        bars.withColumn("change", _change("closing_price")), period + 1, terms
    )
    smoothed = _smooth(
        changes.select(*WINDOW_KEY, *terms),
        {name: (F.col(name), 1 - 1 / period) for name in terms},
    )
    return smoothed.select(
        *WINDOW_KEY, relative_strength_index(F.col("gain"), F.col("loss")).alias("rsi")
    )
