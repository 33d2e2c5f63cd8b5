"""Tune each stock's EMA period by how well the EMA predicts the next close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.indicators import DEFAULT_PERIOD, smoothing_factor
from tickloom.functions.numbers import TOLERANCE
from tickloom.operators.feeds import (
    PRICE_COLUMNS,
    build_tick_series,
    filter_usable_ticks,
)
from tickloom.operators.indicators import price_change
from tickloom.operators.smoothing import with_decayed_sums
from tickloom.sources.archive import read_table

PERIODS = (2, 5, 9, 14, 26, 50)


def find_best_ema_periods(
    ticks: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Return each symbol's shortest period with the lowest mean absolute error, and the default period's error."""
    periods = sorted({*periods, DEFAULT_PERIOD})
    # The forecast error (close minus previous EMA) equals the price change plus the decayed previous error.
    change = F.coalesce(price_change(), F.lit(0.0))
    error_specs = {
        f"error_{period}": (change, 1 - smoothing_factor(period)) for period in periods
    }
    errors = (
        with_decayed_sums(
            build_tick_series(filter_usable_ticks(ticks).select(*PRICE_COLUMNS)),
            error_specs,
            ["stock_symbol"],
        )
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("tick_count"),
            *(
                F.try_divide(F.sum(F.abs(name)), F.count("*") - 1).alias(name)
                for name in error_specs
            ),
        )
        .where(F.col("tick_count") > 1)
    )
    error_threshold = F.array_min(F.array(*error_specs)) + TOLERANCE
    candidates = [
        F.struct(F.lit(period).alias("best_period"), F.col(name).alias("best_error"))
        for period, name in zip(periods, error_specs)
    ]
    best = F.coalesce(
        *(
            F.when(candidate["best_error"] <= error_threshold, candidate)
            for candidate in candidates
        )
    )
    default_error = F.col(f"error_{DEFAULT_PERIOD}").alias("default_error")
    return errors.withColumn("best", best).select(
        "stock_symbol", "tick_count", "best.*", default_error
    )


def fit_ema_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the EMA period that best predicts each stock's next close, and compare it with the default."""
    return find_best_ema_periods(read_table(spark, data_dir, "ticks"))
