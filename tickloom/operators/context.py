"""Temporal joins between ticks and related feeds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.numbers import is_finite, positive_part, has_multiple_values
from tickloom.functions.rules import EXACT_RULES
from tickloom.functions.times import FIVE_MINUTES, MINUTE, shift
from tickloom.operators.asof import asof_join
from tickloom.operators.feeds import (
    filter_positive_price_ticks,
    filter_scored_news,
    filter_usable_ticks,
)
from tickloom.operators.series import RunningAggregate, Series

_EVENT_COLUMNS = ("seq", "stock_symbol", "ts")


def with_sentiment(
    ticks: DataFrame, news: DataFrame, max_age: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Enrich each usable tick with its symbol's latest scored news item, if no older than ``max_age``."""
    column_map = {
        "news_seq": "seq",
        "sentiment_score": "sentiment_score",
        "sentiment_magnitude": "sentiment_magnitude",
    }
    events = filter_usable_ticks(ticks).select(*_EVENT_COLUMNS)
    return asof_join(
        events,
        filter_scored_news(news),
        ["stock_symbol"],
        column_map,
        max_age=max_age,
        copies=True,
    )


def with_macro_reading(
    ticks: DataFrame, readings: DataFrame, max_age: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Enrich each usable tick with the latest reading of any macroeconomic indicator, if no older than ``max_age``."""
    valid_readings = readings.where(
        F.col("indicator_name").isNotNull()
        & F.col("ts").isNotNull()
        & is_finite("value")
    )
    column_map = {
        "indicator_name": "indicator_name",
        "value": "value",
        "reading_ts": "ts",
    }
    return asof_join(
        filter_usable_ticks(ticks).select(*_EVENT_COLUMNS),
        valid_readings,
        [],
        column_map,
        max_age=max_age,
        copies=True,
    )


def with_forward_returns(
    events: DataFrame,
    ticks: DataFrame,
    minutes: Sequence[int],
    max_age: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Add forward returns to events, which must have a unique ``seq``, a ``stock_symbol`` and a ``ts``.

    ``price_before`` is the last price in ``[ts - max_age, ts]``. For each horizon, ``return_<minutes>m`` is the
    log return from it to the last price in ``(ts, ts + minutes]``; null if either is missing. Each price is one
    as-of lookup, which avoids joining an event to every tick in its range.
    """
    lookups = [
        F.struct(F.lit(m).alias("minutes"), shift("ts", m * MINUTE).alias("at"))
        for m in (0, *minutes)
    ]
    matched_prices = asof_join(
        events.select(*_EVENT_COLUMNS, F.inline(F.array(*lookups))),
        filter_positive_price_ticks(ticks),
        ["stock_symbol"],
        {"price": "closing_price", "price_ts": "ts"},
        at="at",
    )

    def price_at(offset: int, in_range: Column) -> Column:
        return F.max(F.when((F.col("minutes") == offset) & in_range, F.col("price")))

    base_price = price_at(0, F.col("price_ts") >= shift("ts", -max_age))
    returns = [
        log_return(base_price, price_at(m, F.col("price_ts") > F.col("ts"))).alias(
            f"return_{m}m"
        )
        for m in minutes
    ]
    return events.join(
        matched_prices.groupBy("seq").agg(base_price.alias("price_before"), *returns),
        "seq",
    )


def with_post_event_activity(
    events: DataFrame, ticks: DataFrame, span: timedelta
) -> DataFrame:
    """Return each event with its symbol's ``tick_count`` and total positive ``volume`` in ``[ts, ts + span)``.

    Both are computed as differences between running totals at the range boundaries. This avoids a range join,
    which would pair every event of a hot symbol with all of its ticks.
    """
    boundaries = [
        F.struct(at.alias("at"), F.lit(sign).alias("sign"))
        for at, sign in ((F.col("ts"), -1), (shift("ts", span), 1))
    ]
    boundary_rows = events.select(
        *_EVENT_COLUMNS, F.inline(F.array(*boundaries)), F.lit(False).alias("is_tick")
    )
    tick_rows = ticks.select(
        "seq",
        "stock_symbol",
        F.col("ts").alias("at"),
        F.lit(True).alias("is_tick"),
        "volume",
    )
    metrics = {
        "tick_count": F.col("is_tick").cast("int"),
        "volume": positive_part("volume"),
    }
    return (
        Series.of(
            boundary_rows.unionByName(tick_rows, allowMissingColumns=True),
            ["stock_symbol"],
            ["at", "is_tick", "seq"],
        )
        .with_running(
            **{name: RunningAggregate("sum", value) for name, value in metrics.items()}
        )
        .where(~F.col("is_tick"))
        .to_frame()
        .groupBy(*_EVENT_COLUMNS)
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in metrics))
    )


def _deduplicate_scored_news(news: DataFrame) -> DataFrame:
    return (
        filter_scored_news(news).select(*_EVENT_COLUMNS, "sentiment_score").distinct()
    )


def compute_news_price_reaction(
    news: DataFrame, ticks: DataFrame, minutes: Sequence[int] = (5, 30)
) -> DataFrame:
    """Return each news item with its ``tone``, the preceding price and its forward returns."""
    sentiment_rule = EXACT_RULES.sentiment_rule()
    tone = (
        F.when(sentiment_rule.buys, "positive")
        .when(sentiment_rule.sells, "negative")
        .otherwise("neutral")
    )
    news_events = _deduplicate_scored_news(news).select(
        *_EVENT_COLUMNS, tone.alias("tone")
    )
    return with_forward_returns(news_events, ticks, minutes).drop("ts")


def estimate_sentiment_impact(
    news: DataFrame, ticks: DataFrame, minutes: int = 15, min_items: int = 3
) -> DataFrame:
    """Fit a per-symbol least-squares regression of post-news forward return on sentiment score."""
    response = f"return_{minutes}m"
    score = "sentiment_score"
    return (
        with_forward_returns(_deduplicate_scored_news(news), ticks, [minutes])
        .where(F.col(response).isNotNull())
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("news_count"),
            F.regr_slope(response, score).alias("slope"),
            F.regr_intercept(response, score).alias("intercept"),
            F.when(
                has_multiple_values(response) & has_multiple_values(score),
                F.regr_r2(response, score),
            ).alias("r_squared"),
            has_multiple_values(score).alias("fits"),
        )
        .where(F.col("fits") & (F.col("news_count") >= min_items))
        .drop("fits")
    )
