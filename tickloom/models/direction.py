"""Predict whether a stock's next bar will close higher, as a learned alternative to the fixed signal rules."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.numbers import finite_or_null
from tickloom.models.linear import LinearModel
from tickloom.operators.bars import (
    bar_window_spec,
    bar_key,
    trailing_window_spec,
    with_returns,
)
from tickloom.operators.feeds import filter_positive_price_ticks, filter_scored_news
from tickloom.operators.indicators import join_indicators, window_indicators
from tickloom.schemas import WINDOW_KEY
from tickloom.sources.archive import last_day_start, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import WHOLE_ARCHIVE, require_unchanged


def _build_features() -> dict[str, Column]:
    """Build the features available at bar close. Each is in [-1, 1], so a bad print cannot dominate the fit."""
    close = F.col("closing_price")
    return_sign = F.signum("bar_return")
    return {
        "strength": F.col("rsi") / 50 - 1,
        "above_average": F.signum(F.round(close - F.col("moving_average"), 8)),
        "above_ema": F.signum(close - F.col("ema")),
        "above_open": F.signum(close - finite_or_null("opening_price")),
        "stillness": F.avg(1 - F.abs(return_sign)).over(trailing_window_spec(24)),
        **{
            f"momentum_{lookback}": F.avg(return_sign).over(
                trailing_window_spec(lookback)
            )
            for lookback in (1, 3, 6, 12)
        },
        **{
            f"mood_{lookback}": F.sum("mood").over(trailing_window_spec(lookback))
            / lookback
            for lookback in (1, 3, 6)
        },
    }


def build_direction_examples(ticks: DataFrame, news: DataFrame) -> DataFrame:
    """Return each bar's features, plus ``went_up`` and ``next_start`` from the symbol's next bar, if any."""
    clipped_score = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "sentiment_score"))
    bar_sentiment = (
        filter_scored_news(news)
        .distinct()
        .groupBy(*bar_key())
        .agg(F.avg(clipped_score).alias("mood"))
    )
    return with_returns(
        join_indicators(
            window_indicators(filter_positive_price_ticks(ticks)), bar_sentiment
        )
    ).select(
        *WINDOW_KEY,
        F.lead("window_start").over(bar_window_spec()).alias("next_start"),
        (
            F.lead("closing_price").over(bar_window_spec()) > F.col("closing_price")
        ).alias("went_up"),
        *(
            F.coalesce(value, F.lit(0.0)).alias(name)
            for name, value in _build_features().items()
        ),
    )


def train_direction(examples: DataFrame, cutoff: Column) -> LinearModel:
    """Fit a logistic regression on the bars whose label was known before the cutoff."""
    train_df = examples.where(F.col("next_start") < cutoff).withColumn(
        "label", F.col("went_up").cast("double")
    )
    return LinearModel.fit(
        LogisticRegression(regParam=0.01, tol=1e-5), train_df, list(_build_features())
    )


def score_direction(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each bar's predicted ``up_probability`` and its actual outcome."""
    probability = F.round(1 / (1 + F.exp(-model.apply())), 9)
    return examples.select(*WINDOW_KEY, "went_up", probability.alias("up_probability"))


def predict_direction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all but the archive's last day, save the model, and score the last day's bars."""
    ticks, news = read_tables(spark, data_dir, "ticks", "news_scores")
    path = f"{output or create_temp_folder(spark)}/model"
    cutoff = last_day_start(ticks)
    require_unchanged(path, ticks, news)
    examples = materialize(build_direction_examples(ticks, news))
    train_direction(examples, cutoff).save(spark, path, WHOLE_ARCHIVE)
    holdout_df = examples.where(
        (F.col("window_start") >= cutoff) & F.col("went_up").isNotNull()
    )
    return score_direction(holdout_df, LinearModel.load(spark, path))
