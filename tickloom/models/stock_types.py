"""Cluster stocks into types so that rule thresholds can be set per type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.models.kmeans import fit_kmeans
from tickloom.operators.feeds import filter_positive_price_ticks, build_tick_series
from tickloom.sources.archive import read_table

FEATURE_COLUMNS = ("log_ticks", "log_price", "jumpiness")


def compute_symbol_features(ticks: DataFrame, min_ticks: int = 20) -> DataFrame:
    """Compute each symbol's log tick count, mean log price and mean absolute tick-to-tick log return."""
    close = F.col("closing_price")
    return (
        build_tick_series(filter_positive_price_ticks(ticks))
        .to_frame()
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.avg(F.log(close)).alias("log_price"),
            F.avg(F.abs(log_return(F.col("previous_close"), close))).alias("jumpiness"),
        )
        .where(F.col("tick_count") >= min_ticks)
        .withColumn("log_ticks", F.log("tick_count"))
        .select("stock_symbol", *FEATURE_COLUMNS)
    )


def cluster_symbols(spark: SparkSession, data_dir: str, types: int = 4) -> DataFrame:
    """Cluster symbols with k-means and return each symbol's features and cluster assignment."""
    features = compute_symbol_features(read_table(spark, data_dir, "ticks"))
    clustered, _ = fit_kmeans(
        features, ["stock_symbol"], FEATURE_COLUMNS, types, starts=3
    )
    return clustered
