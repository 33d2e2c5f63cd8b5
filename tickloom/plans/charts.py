"""Bars and chart indicators for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.indicators import DEFAULT_PERIOD
from tickloom.operators import bars, charts
from tickloom.sources.archive import read_table


def _load_bar_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.compute_bar_closes(read_table(spark, data_dir, "ticks"))


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-minute, 5-minute, hourly and daily OHLCV bars."""
    return bars.build_ohlcv_bars(read_table(spark, data_dir, "ticks"))


def gap_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's closes at 5-minute intervals between its first and last bar of each day."""
    return bars.forward_fill_gaps(_load_bar_closes(spark, data_dir))


def volatility_bands(
    spark: SparkSession, data_dir: str, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute standard-deviation (Bollinger) bands around a moving average of 5-minute closes."""
    return charts.compute_volatility_bands(
        _load_bar_closes(spark, data_dir), length, deviations
    )


def average_crossovers(
    spark: SparkSession, data_dir: str, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Return the 5-minute bars where a symbol's fast and slow moving averages cross."""
    return charts.detect_average_crossovers(
        _load_bar_closes(spark, data_dir), fast, slow
    )


def macd(
    spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD and its signal line on 5-minute bars."""
    return charts.macd(_load_bar_closes(spark, data_dir), fast, slow, signal)


def smoothed_rsi(
    spark: SparkSession, data_dir: str, period: int = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the RSI on 5-minute bars with Wilder's smoothing, as used by charting tools."""
    return charts.compute_smoothed_rsi(_load_bar_closes(spark, data_dir), period)
