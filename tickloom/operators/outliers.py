"""Detect bad prints (outlier closes per symbol and hour) using iterative sigma clipping."""

import math
from datetime import timedelta
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.times import HOUR, window_start
from tickloom.operators.feeds import PRICE_COLUMNS, filter_usable_ticks
from tickloom.operators.frames import union_all
from tickloom.schemas import WINDOW_KEY

LEVELS_PER_TASK = 100_000
# Prevents floating-point error in the mean from clipping groups of identical closes.
_TOLERANCE = 1e-6
_PRICE_LEVEL_KEY = [*WINDOW_KEY, "closing_price"]


def clip_bad_prints(
    ticks: DataFrame,
    num_stddevs: float = 4.0,
    window: timedelta = HOUR,
    levels_per_task: int = LEVELS_PER_TASK,
) -> DataFrame:
    """Return each group's outlier ticks, with the clipping pass that detected them in ``removed_in``.

    Large outliers mask smaller ones, so clipping repeats on the remaining ticks until none are removed. Ticks
    are first aggregated by price level, since even a very busy hour has few levels. A group with at most
    ``levels_per_task`` levels runs all its passes in one task; larger groups need a Spark job per pass.
    """
    prices = filter_usable_ticks(ticks).select(
        *PRICE_COLUMNS, window_start("ts", window).alias("window_start")
    )
    levels = materialize(prices.groupBy(*_PRICE_LEVEL_KEY).count())
    large_groups = materialize(
        levels.groupBy(*WINDOW_KEY).count().where(F.col("count") > levels_per_task)
    )
    removed_dfs = [
        _clip_small_groups(
            levels.join(large_groups, WINDOW_KEY, "left_anti"), num_stddevs
        )
    ]
    removed_dfs += _clip_large_groups(
        prices, levels, large_groups.select(*WINDOW_KEY), num_stddevs
    )
    return prices.join(materialize(union_all(removed_dfs)), _PRICE_LEVEL_KEY).select(
        *PRICE_COLUMNS, "removed_in"
    )


def _compute_removal_passes(
    closes: np.ndarray, counts: np.ndarray, num_stddevs: float
) -> np.ndarray:
    """Return the pass number that removes each price level in a group, or 0 if the level is retained."""
    passes = np.zeros(len(closes), np.int32)
    for pass_number in count(1):
        inlier_mask = passes == 0
        mean = np.average(closes[inlier_mask], weights=counts[inlier_mask])
        stddev = math.sqrt(
            np.average((closes[inlier_mask] - mean) ** 2, weights=counts[inlier_mask])
        )
        outlier_mask = inlier_mask & (
            np.abs(closes - mean) > num_stddevs * stddev + _TOLERANCE
        )
        passes[outlier_mask] = pass_number
        if not outlier_mask.any() or passes.all():
            return passes


def _clip_small_groups(levels: DataFrame, num_stddevs: float) -> DataFrame:
    """Return the clipped price levels for groups small enough to process in a single task."""

    @F.pandas_udf("array<int>")
    def removal_passes_udf(closes: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _compute_removal_passes(*group, num_stddevs)
                for group in zip(closes, counts)
            ]
        )

    return (
        levels.groupBy(*WINDOW_KEY)
        .agg(F.collect_list(F.struct("closing_price", "count")).alias("level"))
        .select(*WINDOW_KEY, "level.closing_price", "level.count")
        .withColumn("removed_in", removal_passes_udf("closing_price", "count"))
        .select(*WINDOW_KEY, F.inline(F.arrays_zip("closing_price", "removed_in")))
        .where(F.col("removed_in") > 0)
    )


def _clip_large_groups(
    prices: DataFrame, levels: DataFrame, groups: DataFrame, num_stddevs: float
) -> list[DataFrame]:
    """Return the price levels clipped in each pass, for groups of any size.

    The remaining closes always form a contiguous range, so only its bounds are tracked.
    """
    close = F.col("closing_price")
    in_bounds = close.between(F.col("low"), F.col("high"))
    max_deviation = num_stddevs * F.stddev_pop(close) + _TOLERANCE
    bounds = groups.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    removed_dfs = []
    while not bounds.isEmpty():
        bounds = materialize(
            prices.join(bounds, WINDOW_KEY)
            .where(in_bounds)
            .groupBy(*WINDOW_KEY)
            .agg(
                F.min(close).alias("least"),
                F.max(close).alias("greatest"),
                F.greatest(F.min(close), F.avg(close) - max_deviation).alias("low"),
                F.least(F.max(close), F.avg(close) + max_deviation).alias("high"),
            )
            .where(
                (F.col("low") > F.col("least")) | (F.col("high") < F.col("greatest"))
            )
        )
        outliers = levels.join(bounds, WINDOW_KEY).where(
            close.between(F.col("least"), F.col("greatest")) & ~in_bounds
        )
        removed_dfs.append(
            outliers.select(
                *_PRICE_LEVEL_KEY, F.lit(len(removed_dfs) + 1).alias("removed_in")
            )
        )
    return removed_dfs
