"""Walk-forward tuning of the signal rules: select parameters on all prior days, then test on the next day.

A trade enters at a window's close in the signalled direction and exits at the close of the stock's next window
on the same UTC day. Its gain is the log return, excluding costs. Parameter sets are ranked by ``lead`` (winning
trades minus losing trades), because a few ticks with the wrong symbol would dominate a ranking by gain.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import (
    DEFAULT_PERIOD,
    log_return,
    one_step_ema,
    relative_strength_index,
)
from tickloom.functions.rules import DEFAULT_RULES, Rule, SignalRules
from tickloom.functions.times import MINUTE, on_time, utc_date, window_start
from tickloom.operators.feeds import filter_in_range_ticks, filter_positive_price_ticks
from tickloom.operators.signals import DEFAULT_STRATEGY, Strategy
from tickloom.sources.archive import read_tables

DEFAULT_PARAMS = {
    "window_minutes": DEFAULT_STRATEGY.window // MINUTE,
    "ema_period": DEFAULT_PERIOD,
    "oversold": DEFAULT_RULES.oversold,
    "overbought": DEFAULT_RULES.overbought,
    "band": DEFAULT_RULES.band,
    "sentiment": DEFAULT_RULES.sentiment,
}


@dataclass(frozen=True)
class ParamGrid:
    """Candidate values for a full grid search. Each parameter's values must include its default."""

    window_minutes: tuple[int, ...] = (1, 5, 15)
    ema_period: tuple[int, ...] = (5, 14, 26)
    oversold: tuple[int, ...] = (10, 20, 30)
    overbought: tuple[int, ...] = (70, 80, 90)
    band: tuple[float, ...] = (0.01, 0.02, 0.05)
    sentiment: tuple[float, ...] = (0.3, 0.5, 0.7)

    def __post_init__(self) -> None:
        for name, default in DEFAULT_PARAMS.items():
            if default not in getattr(self, name):
                raise ValueError(
                    f"the values of {name} must include the default, {default}"
                )


DEFAULT_GRID = ParamGrid()


def run_walk_forward(
    ticks: DataFrame, news: DataFrame, grid: ParamGrid = DEFAULT_GRID
) -> DataFrame:
    """For each day after the first, select the parameters with the highest ``lead`` over all prior days and
    compare their results on that day with the defaults. Ties favour the defaults.
    """
    prior_days = (
        Window.partitionBy(*DEFAULT_PARAMS)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    params = F.struct(*DEFAULT_PARAMS)
    is_default = params == F.struct(
        *(F.lit(value).alias(name) for name, value in DEFAULT_PARAMS.items())
    )
    ranking_key = F.struct("training_lead", is_default, params)

    def build_metric_columns(prefix: str) -> list[Column]:
        metrics = {
            "trades": F.col("trades"),
            "hit_rate": F.try_divide("hits", "trades"),
            "gain": F.col("gain"),
        }
        return [value.alias(f"{prefix}_{name}") for name, value in metrics.items()]

    training_metrics = {
        f"training_{name}": F.sum(name).over(prior_days)
        for name in ("trades", "lead", "gain")
    }
    tuned_result = F.struct(
        *DEFAULT_PARAMS, *training_metrics, *build_metric_columns("tuned")
    )
    default_result = F.struct(*build_metric_columns("default"))
    return (
        evaluate_grid_by_day(ticks, news, grid)
        .withColumns(training_metrics)
        .where(F.col("training_gain").isNotNull())
        .groupBy("trade_date")
        .agg(
            F.max_by(tuned_result, ranking_key).alias("tuned"),
            F.max_by(default_result, is_default).alias("default"),
        )
        .select("trade_date", "tuned.*", "default.*")
    )


def evaluate_grid_by_day(
    ticks: DataFrame, news: DataFrame, grid: ParamGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute daily ``trades``, ``hits``, ``lead`` and total ``gain`` for every parameter combination.

    Bars with identical votes across all rules and parameter values produce identical trades, and there are only a
    few hundred such vote patterns. Bars are pre-aggregated by pattern, so the grid size never multiplies the data size.
    """
    next_return = F.col("move")
    emas = {
        f"ema_{p}": one_step_ema(F.col("closing_price"), F.col("previous_close"), p)
        for p in grid.ema_period
    }
    votes = {
        "by_news": [
            _vote(
                "news", SignalRules(sentiment=cutoff).sentiment_rule(), sentiment=cutoff
            )
            for cutoff in grid.sentiment
        ],
        "by_rsi": [
            _vote(
                "rsi", SignalRules(high, low).rsi_rule(), oversold=low, overbought=high
            )
            for low, high in product(grid.oversold, grid.overbought)
        ],
        "by_band": [
            _vote(
                "band",
                SignalRules(band=band).band_rule(f"ema_{period}"),
                ema_period=period,
                band=band,
            )
            for period, band in product(grid.ema_period, grid.band)
        ],
    }
    vote_patterns = (
        _build_bar_features(ticks, news, grid.window_minutes)
        .withColumns(emas)
        .groupBy(
            "trade_date",
            "window_minutes",
            *(F.array(*columns).alias(name) for name, columns in votes.items()),
        )
        .agg(
            F.count(next_return).alias("bars"),
            F.count_if(next_return > 0).alias("rises"),
            F.count_if(next_return < 0).alias("falls"),
            F.sum(next_return).alias("move"),
        )
    )
    for name in votes:
        vote_patterns = vote_patterns.select("*", F.inline(name)).drop(name)
    side = F.coalesce("news_side", "rsi_side", "band_side", F.lit(0))
    return vote_patterns.groupBy("trade_date", *DEFAULT_PARAMS).agg(
        F.sum(F.abs(side) * F.col("bars")).alias("trades"),
        F.sum(
            F.when(side > 0, F.col("rises")).when(side < 0, F.col("falls")).otherwise(0)
        ).alias("hits"),
        F.sum(side * (F.col("rises") - F.col("falls"))).alias("lead"),
        F.sum(side * F.coalesce(next_return, F.lit(0.0))).alias("gain"),
    )


def _vote(name: str, rule: Rule, **params: float) -> Column:
    """Build a struct of a rule's vote (1 to buy, -1 to sell, otherwise null) and its parameters."""
    side = F.when(rule.sells, -1).when(rule.buys, 1).alias(f"{name}_side")
    return F.struct(
        side, *(F.lit(value).alias(param) for param, value in params.items())
    )


def _build_bar_features(
    ticks: DataFrame, news: DataFrame, bar_sizes: tuple[int, ...]
) -> DataFrame:
    """Roll up one-minute bars to each bar size, with the rule inputs and the next-bar log return as ``move``."""
    minute_strategy = Strategy(window=MINUTE)
    windows = [
        F.struct(
            F.lit(n).alias("window_minutes"),
            window_start("ts", n * MINUTE).alias("start"),
        )
        for n in bar_sizes
    ]
    total_gain, total_loss = (
        F.sum(F.col(name) * F.col("tick_count")) for name in ("avg_gain", "avg_loss")
    )
    intraday_window = Window.partitionBy(
        "stock_symbol", "window_minutes", "trade_date"
    ).orderBy("start")
    return (
        minute_strategy.with_news(minute_strategy.indicators(ticks), news)
        .select("*", F.inline(F.array(*windows)))
        .groupBy("stock_symbol", "window_minutes", "start")
        .agg(
            relative_strength_index(total_gain, total_loss).alias("rsi"),
            *(
                F.max_by(name, "ts").alias(name)
                for name in ("closing_price", "previous_close", "sentiment_score")
            ),
        )
        .withColumn("trade_date", utc_date("start"))
        .withColumn(
            "move",
            log_return(
                F.col("closing_price"), F.lead("closing_price").over(intraday_window)
            ),
        )
    )


def walk_forward_rule_tuning(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = DEFAULT_GRID,
    drop_bad_prints: bool = False,
    history: bool = False,
) -> DataFrame:
    """Tune window, EMA period and thresholds on past days, and compare the next day's trades with the defaults.

    Late-arriving ticks and news are excluded, since live trading would not have seen them.
    ``drop_bad_prints`` also excludes ticks whose close is outside their own high-low range.
    ``history`` reads the history tables (weeks of data) instead of the current feeds (a few days).
    """
    tables = ("tick_history", "news_history") if history else ("ticks", "news_scores")
    ticks, news = (
        feed.where(on_time()) for feed in read_tables(spark, data_dir, *tables)
    )
    return run_walk_forward(
        (
            filter_in_range_ticks(ticks)
            if drop_bad_prints
            else filter_positive_price_ticks(ticks)
        ),
        news,
        grid,
    )
