"""Generate trading signals from indicators."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import DEFAULT_PERIOD, one_step_ema
from tickloom.functions.rules import DEFAULT_RULES, EXACT_RULES, SignalRules
from tickloom.functions.times import FIVE_MINUTES
from tickloom.operators.asof import asof_join
from tickloom.operators.documents import field, with_parsed_json
from tickloom.operators.feeds import (
    PRICE_COLUMNS,
    filter_with_symbol_and_time,
    filter_scored_news,
    filter_usable_ticks,
)
from tickloom.operators.indicators import KNOWN_EMA, window_indicators
from tickloom.schemas import (
    KIND_FIELDS,
    NEWS,
    ORDER,
    TICK,
    VALUATION,
    WINDOW_KEY,
    WINDOW_SIGNALS,
    column_names,
    field_types,
)


@dataclass(frozen=True)
class Strategy:
    """The parameters and rules for generating signals from ticks and news, shared by batch and streaming jobs."""

    window: timedelta = FIVE_MINUTES
    period: int = DEFAULT_PERIOD
    recursive_ema: bool = False
    news_age: timedelta = FIVE_MINUTES
    rules: SignalRules = DEFAULT_RULES

    def indicators(self, ticks: DataFrame) -> DataFrame:
        """Compute indicators per symbol and window, with the ``seq``, ``ts`` and close of the window's last tick."""
        prices = filter_usable_ticks(ticks).select(
            *PRICE_COLUMNS, *({KNOWN_EMA} & set(ticks.columns))
        )
        return window_indicators(prices, self.window, self.period, self.recursive_ema)

    def with_news(self, indicators: DataFrame, news: DataFrame) -> DataFrame:
        """Add the latest ``sentiment_score`` as of each window's last tick, or null if none is within ``news_age``."""
        return _with_latest(
            indicators, filter_scored_news(news), ["sentiment_score"], self.news_age
        )

    def signals(self, indicators: DataFrame, news: DataFrame) -> DataFrame:
        """Generate one signal per row of ``indicators``, with the ``seq`` and ``ts`` of the window's last tick."""
        decisions = self.with_news(indicators, news).withColumns(self.rules.decision())
        return decisions.withColumnRenamed("stock_symbol", "stock").select(
            *column_names(WINDOW_SIGNALS), "seq", "ts"
        )


DEFAULT_STRATEGY = Strategy()


def _with_latest(
    windows: DataFrame, feed: DataFrame, fields: list[str], max_age: timedelta
) -> DataFrame:
    column_mapping = {name: name for name in fields}
    return asof_join(
        windows,
        feed,
        ["stock_symbol"],
        column_mapping,
        max_age=max_age,
        left_id=None,
        copies=True,
    )


def trading_signals(
    ticks: DataFrame, news: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """BUY, SELL or HOLD for each stock and window, with the reason and the values behind it."""
    return strategy.signals(strategy.indicators(ticks), news).drop("seq", "ts")


def indicator_records(
    ticks: DataFrame,
    orders: DataFrame,
    news: DataFrame,
    valuations: DataFrame,
    window: timedelta = FIVE_MINUTES,
    max_age: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Enrich each window's last tick and indicators with the latest order, news and valuation as of that tick."""
    records = window_indicators(filter_usable_ticks(ticks), window).select(
        *WINDOW_KEY,
        "ts",
        *KIND_FIELDS[TICK],
        F.col("moving_average").alias("moving_avg"),
        "ema",
        "rsi",
    )
    for kind, feed in ((ORDER, orders), (NEWS, news), (VALUATION, valuations)):
        records = _with_latest(
            records, filter_with_symbol_and_time(feed), list(KIND_FIELDS[kind]), max_age
        )
    return records


def compare_ema_variants(
    ticks: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Evaluate the price-band rule per window with both the one-step and the recursive EMA."""
    prices = filter_usable_ticks(ticks).select(*PRICE_COLUMNS)
    emas = window_indicators(
        prices, strategy.window, strategy.period, recursive=True
    ).select(
        *WINDOW_KEY,
        "closing_price",
        one_step_ema(
            F.col("closing_price"), F.col("previous_close"), strategy.period
        ).alias("one_step_ema"),
        F.col("ema").alias("recursive_ema"),
    )
    return emas.withColumns(
        {
            f"{variant}_action": strategy.rules.band_rule(f"{variant}_ema").vote
            for variant in ("one_step", "recursive")
        }
    )


def count_rule_conflicts(
    posts: DataFrame, rules: SignalRules = EXACT_RULES
) -> DataFrame:
    """Return the count and share of posted records per combination of the three rule votes and resulting action."""
    required_columns = ["closing_price", "ema", "rsi"]
    input_types = field_types(*required_columns, "sentiment_score")
    records = with_parsed_json(posts, "body", input_types).select(
        *(field(name).alias(name) for name in input_types)
    )
    votes = [
        rule.vote.alias(f"{name}_vote") for name, rule in rules.by_priority().items()
    ]
    counts = (
        records.dropna(subset=required_columns)
        .groupBy(*votes, rules.decision()["action"].alias("action"))
        .agg(F.count("*").alias("record_count"))
    )
    # There are at most 27 combinations, so it is safe to collect them into a single row with their total.
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("record_count").alias("total"),
        )
        .select(F.inline("counts"), "total")
        .select(
            *counts.columns, (F.col("record_count") / F.col("total")).alias("share")
        )
    )
