"""Per-stock anomaly detection on live windows, based on price range, volume, orders and news.

A stock's profile is the mean and covariance of these measures over its historical windows. A window's score is its
Mahalanobis distance from the profile, which flags unusual combinations (such as heavy volume without the usual price
range) as well as extreme values.
"""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import finite_or_null, is_positive, positive_part
from tickloom.functions.times import (
    ALLOWED_DELAY,
    FIVE_MINUTES,
    format_interval,
    on_time,
)
from tickloom.operators.feeds import filter_with_symbol_and_time
from tickloom.operators.frames import union_all
from tickloom.sources.archive import last_day_start, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import WHOLE_ARCHIVE, require_unchanged
from tickloom.sources.tables import MergeTable
from tickloom.streaming.job import ClosedWindowJob, apply_watermark, without_copies
from tickloom.streaming.replay import replay

MEASURES = ("price_range", "volume", "order_count", "news_weight")
# The row with a null symbol is the market-wide profile, the fallback for stocks with too little history.
PROFILE_SCHEMA = "stock_symbol string, history_windows bigint, mean array<double>, spread array<double>, precision array<double>"
# With four normally distributed measures, one window in a thousand exceeds this distance.
ANOMALY_THRESHOLD = 4.3
# Added to each variance, so that a change in a previously constant measure does not produce an infinite score.
_MIN_VARIANCE = 0.05
_MEASURE_PAIRS = list(product(range(len(MEASURES)), repeat=2))


def window_activity(ticks: DataFrame, orders: DataFrame, news: DataFrame) -> DataFrame:
    """Aggregate batch data or watermarked streams per symbol and 5-minute window: closing price range in basis
    points, volume, order count and total absolute news sentiment. Orders and news are deduplicated.
    """
    price = F.when(is_positive("closing_price"), F.col("closing_price")).alias("price")
    strength = F.abs(finite_or_null("sentiment_score")).alias("strength")
    event_feeds = [
        orders.select("seq", "stock_symbol", "ts", F.lit(1).alias("order")),
        news.select("seq", "stock_symbol", "ts", strength),
    ]
    return (
        union_all(
            [
                ticks.select("stock_symbol", "ts", price, "volume"),
                without_copies(union_all(event_feeds)),
            ]
        )
        .groupBy("stock_symbol", F.window("ts", format_interval(FIVE_MINUTES)))
        .agg(
            positive_part(1e4 * log_return(F.min("price"), F.max("price"))).alias(
                "price_range"
            ),
            F.sum(positive_part("volume")).alias("volume"),
            F.count("order").alias("order_count"),
            F.sum(positive_part("strength")).alias("news_weight"),
        )
        .select("stock_symbol", F.col("window.start").alias("window_start"), *MEASURES)
    )


def _log_measures() -> list[Column]:
    return [F.log1p(name) for name in MEASURES]


def fit_profiles(activity: DataFrame, min_windows: int = 20) -> DataFrame:
    """Fit a profile for each stock with at least ``min_windows`` windows, plus a market-wide profile."""

    @F.pandas_udf("array<double>")
    def invert_covariances(covariances: pd.Series) -> pd.Series:
        matrices = np.stack(covariances).reshape(-1, len(MEASURES), len(MEASURES))
        return pd.Series(list(np.linalg.inv(matrices).reshape(len(covariances), -1)))

    features = _log_measures()
    covariance = {
        (i, j): F.covar_pop(features[i], features[j]) + _MIN_VARIANCE * (i == j)
        for i, j in _MEASURE_PAIRS
    }
    return (
        activity.rollup("stock_symbol")
        .agg(
            F.count("*").alias("history_windows"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.array(*(F.sqrt(covariance[i, i]) for i in range(len(MEASURES)))).alias(
                "spread"
            ),
            F.array(*covariance.values()).alias("covariance"),
        )
        .where(
            (F.col("history_windows") >= min_windows) | F.col("stock_symbol").isNull()
        )
        .withColumn("precision", invert_covariances("covariance"))
        .drop("covariance")
    )


def score_activity(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each window's anomaly ``score``, an ``unusual`` flag and the measure with the largest absolute z-score.

    ``history_windows`` is 0 where the market-wide profile was used. The score is null if there is no history at all.
    """
    profile = F.struct("mean", "spread", "precision")
    market_row = (
        profiles.where(F.col("stock_symbol").isNull())
        .select(F.to_json(profile))
        .first()
    )
    stock_profiles = profiles.select(
        "stock_symbol", "history_windows", profile.alias("profile")
    )
    fallback = F.from_json(
        F.lit(market_row[0] if market_row else "null"),
        stock_profiles.schema["profile"].dataType,
    )
    deviations = [
        feature - F.col("profile.mean")[index]
        for index, feature in enumerate(_log_measures())
    ]
    distance = F.sqrt(
        sum(
            deviations[i] * deviations[j] * F.col("profile.precision")[k]
            for k, (i, j) in enumerate(_MEASURE_PAIRS)
        )
    )
    z_scores = [
        F.struct(
            F.abs(deviation) / F.col("profile.spread")[index], F.lit(name).alias("name")
        )
        for index, (name, deviation) in enumerate(zip(MEASURES, deviations))
    ]
    return (
        activity.join(stock_profiles, "stock_symbol", "left")
        .withColumn("profile", F.coalesce("profile", fallback))
        .withColumn("score", distance)
        .select(
            *activity.columns,
            F.coalesce("history_windows", F.lit(0)).alias("history_windows"),
            "score",
            (F.col("score") > ANOMALY_THRESHOLD).alias("unusual"),
            F.when(F.col("score").isNotNull(), F.greatest(*z_scores)["name"]).alias(
                "main_cause"
            ),
        )
    )


class ActivityMonitor(ClosedWindowJob):
    """Scores each window of live ticks, orders and news against the fitted profiles once the window closes."""

    schema = (
        "stock_symbol string, window_start timestamp, price_range double, volume bigint, order_count bigint, "
        "news_weight double, history_windows bigint, score double, unusual boolean, main_cause string"
    )

    def __init__(
        self, profiles: DataFrame, output: str, delay: timedelta = ALLOWED_DELAY
    ):
        super().__init__(profiles.sparkSession, output, delay)
        self.profiles = profiles

    def transform(
        self, ticks: DataFrame, orders: DataFrame, news: DataFrame
    ) -> DataFrame:
        feeds = (
            apply_watermark(feed, self.delay, F.col("stock_symbol").isNotNull())
            for feed in (ticks, orders, news)
        )
        return score_activity(window_activity(*feeds), self.profiles)


def unusual_activity_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save profiles on all but the archive's last day, then score that day as a stream."""
    output = output or create_temp_folder(spark)
    feeds = read_tables(spark, data_dir, "ticks", "book_orders", "news_scores")
    is_historical = F.col("ts") < last_day_start(feeds[0])
    history = window_activity(
        *(
            filter_with_symbol_and_time(feed).where(is_historical & on_time())
            for feed in feeds
        )
    )
    profiles = MergeTable(spark, f"{output}/profiles", PROFILE_SCHEMA)
    require_unchanged(profiles.path, *feeds)
    profiles.replace(fit_profiles(history), WHOLE_ARCHIVE)
    return replay(
        ActivityMonitor(profiles.read(), output),
        *(feed.where(~is_historical) for feed in feeds),
    )
