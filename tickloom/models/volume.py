"""Forecast the volume of a stock's next bar, used to size the order that follows a signal.

The model is linear in log volume. It uses the previous bar as a baseline and learns adjustments for mean
reversion toward longer moving averages and for intraday seasonality.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.numbers import positive_part
from tickloom.functions.times import DAY, HOUR, seconds_between, shift, window_start
from tickloom.models.linear import LinearModel
from tickloom.operators.bars import bar_window_spec, bar_key, traded_volume
from tickloom.operators.feeds import filter_usable_ticks
from tickloom.schemas import WINDOW_KEY
from tickloom.sources.archive import last_day_start, read_table

# Pseudo-count of zero-effect bars, which shrinks the seasonal effect toward zero for times of day with few bars.
_PRIOR_BARS = 10


def _trailing_mean(name: str, num_bars: int) -> Column:
    return F.avg(name).over(bar_window_spec().rowsBetween(-num_bars, -1))


def _build_features() -> dict[str, Column]:
    """Build feature expressions using only information available before a bar starts."""
    reversion = {
        f"pull_{n}": _trailing_mean("level", n) - _trailing_mean("level", 1)
        for n in (2, 3, 6, 12, 48)
    }
    is_after_gap = F.lag("window_start").over(bar_window_spec()) < shift(
        "window_start", -HOUR
    )
    return {
        **reversion,
        "pull_after_pause": F.when(is_after_gap, reversion["pull_48"]).otherwise(0.0),
        **{
            f"season_{n}": F.col("season") - _trailing_mean("season", n)
            for n in (1, 3, 12)
        },
    }


def compute_volume_forecasts(ticks: DataFrame, cutoff: Column) -> DataFrame:
    """Train on the bars before the cutoff and make one-step-ahead forecasts for the remaining bars."""
    bars = materialize(
        filter_usable_ticks(ticks).groupBy(*bar_key()).agg(traded_volume())
    ).withColumns(
        {
            "level": F.log1p("volume"),
            "time_of_day": seconds_between(
                window_start("window_start", DAY), "window_start"
            ),
        }
    )
    is_train = F.col("window_start") < cutoff
    seasonal_effects = (
        bars.where(is_train)
        .withColumn(
            "excess",
            F.col("level") - F.avg("level").over(Window.partitionBy("stock_symbol")),
        )
        .groupBy("time_of_day")
        .agg((F.sum("excess") / (F.count("*") + _PRIOR_BARS)).alias("season"))
    )
    features = _build_features()
    examples = materialize(
        bars.join(seasonal_effects, "time_of_day", "left")
        .fillna(0.0, ["season"])
        .withColumns({**features, "previous_level": _trailing_mean("level", 1)})
        .where(F.col("previous_level").isNotNull())
        .withColumn("label", F.col("level") - F.col("previous_level"))
    )
    model = LinearModel.fit(
        LinearRegression(regParam=0.01, solver="normal"),
        examples.where(is_train),
        list(features),
    )
    forecast = F.round(
        F.expm1(positive_part(F.col("previous_level") + model.apply())), 3
    )
    return examples.where(~is_train).select(
        *WINDOW_KEY, "volume", forecast.alias("volume_forecast")
    )


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each 5-minute bar on the archive's last day, using a model trained on prior days."""
    ticks = read_table(spark, data_dir, "ticks")
    return compute_volume_forecasts(ticks, last_day_start(ticks))
