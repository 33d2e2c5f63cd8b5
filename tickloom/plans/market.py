"""Market-wide metrics and correlations between stocks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, market
from tickloom.operators.bars import compute_bar_closes, bar_returns, with_returns
from tickloom.operators.records import filter_valid_signals
from tickloom.sources.archive import read_table, read_tables


def stock_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dashboard row per listed stock: latest price, valuation, sentiment, signal and market cap rank."""
    tables = read_tables(
        spark, data_dir, "listed_symbols", "ticks", "fundamentals", "news_scores"
    )
    return market.build_stock_overview(
        *tables, filter_valid_signals(read_table(spark, data_dir, "signal_posts"))
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index with advancer and decliner counts per 5-minute window."""
    ticks, valuations = read_tables(spark, data_dir, "ticks", "fundamentals")
    return market.compute_market_index(bar_returns(ticks), valuations)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's market beta from 5-minute returns."""
    return market.compute_market_beta(bar_returns(read_table(spark, data_dir, "ticks")))


def correlated_peers(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each stock's most correlated peers by 5-minute returns."""
    return correlation.find_correlated_peers(
        with_returns(compute_bar_closes(read_table(spark, data_dir, "ticks"))), peers
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find groups of correlated stocks, whose signals should not be treated as independent."""
    return correlation.find_comovement_groups(
        with_returns(compute_bar_closes(read_table(spark, data_dir, "ticks"))),
        threshold,
    )
