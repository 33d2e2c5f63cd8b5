"""Per-stock returns, risk metrics and large price moves."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import alerts, performance
from tickloom.sources.archive import read_table


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily close, return, realized volatility and volume."""
    return performance.compute_daily_performance(read_table(spark, data_dir, "ticks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and recovery timestamp."""
    return performance.max_drawdown(read_table(spark, data_dir, "ticks"))


def top_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top gainers and losers for each hour."""
    return performance.find_top_movers(read_table(spark, data_dir, "ticks"), places)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each stock's tick-to-tick returns."""
    return performance.estimate_return_quantiles(read_table(spark, data_dir, "ticks"))


def price_move_alerts(
    spark: SparkSession, data_dir: str, move: float = 0.05
) -> DataFrame:
    """Emit an alert whenever a stock's price has moved by more than the fraction ``move`` since its last alert."""
    return alerts.detect_price_moves(read_table(spark, data_dir, "ticks"), move)
