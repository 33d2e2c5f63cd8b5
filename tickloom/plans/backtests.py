"""Backtests that evaluate signals against subsequent price movements."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtests
from tickloom.operators.records import filter_valid_signals
from tickloom.sources.archive import read_table, read_tables


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional hit rates per signal reason at 5-, 15- and 60-minute horizons."""
    posts, ticks = read_tables(spark, data_dir, "signal_posts", "ticks")
    return backtests.compute_hit_rates(filter_valid_signals(posts), ticks)


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate round-trip trades from the BUY and SELL signals and compute their returns."""
    posts, ticks = read_tables(spark, data_dir, "signal_posts", "ticks")
    return backtests.compute_round_trips(filter_valid_signals(posts), ticks)


def rsi_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 16 pairs of oversold and overbought RSI thresholds by next-bar return."""
    return backtests.sweep_rsi_thresholds(read_table(spark, data_dir, "ticks"))
