"""Test indicators, signal rules and statistics against hand-computed examples."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_dataframe,
    signal,
    tick,
    values,
)
from tickloom.functions.rules import DEFAULT_RULES, EXACT_RULES, SignalRules
from tickloom.functions.times import HOUR
from tickloom.operators import history
from tickloom.operators.indicators import (
    join_indicators,
    moving_average,
    compute_tick_emas,
    window_indicators,
)
from tickloom.operators.signals import Strategy, trading_signals
from tickloom.schemas import WINDOW_KEY

TICKS = [
    tick(1, "A", 0, 100.0),
    tick(2, "B", 10, 50.0),
    tick(4, "A", 60, 115.0),
    tick(6, "A", 180, 85.0),
    tick(7, "A", 299.5, 100.0),
    tick(8, "A", 300, 130.0),
    tick(9, "B", 310, 35.0),
    tick(10, "A", 480, 130.0),
]
NEWS = [make_event(5, "A", 120, sentiment_score=0.8)]
SIGNALS = [
    signal(1, "A", "BUY", 3600),
    signal(2, "A", "SELL", 9000),
    signal(3, "A", "HOLD", 4000),
    signal(4, "A", "BUY", 3599),
    signal(5, "B", "SELL", 100),
    signal(6, "C", "buy", 5000),
]


def evaluate_rules(spark, rules, cases):
    schema = "seq bigint, rsi double, closing_price double, sentiment_score double, ema double"
    rows = [
        {
            "seq": n,
            "rsi": rsi,
            "closing_price": close,
            "sentiment_score": score,
            "ema": 100,
        }
        for n, (rsi, close, score) in enumerate(cases)
    ]
    return values(
        make_dataframe(spark, schema, rows).withColumns(rules.decision()),
        "action",
        "reason",
        order="seq",
    )


@pytest.mark.parametrize("rules", [DEFAULT_RULES, EXACT_RULES])
def test_first_matching_rule_takes_precedence(spark, rules):
    cases = {
        (70, 105, 0.5): ("HOLD", "No signal"),
        (30, 95, -0.5): ("HOLD", "No signal"),
        (70.01, 90, None): ("SELL", "Overbought (RSI > 70)"),
        (29.99, 110, None): ("BUY", "Oversold (RSI < 30)"),
        (50, 105.01, 0): ("SELL", "Price 5% above EMA"),
        (50, 94.99, None): ("BUY", "Price 5% below EMA"),
        (90, 110, 0.51): ("BUY", "Positive Sentiment"),
        (10, 90, -0.51): ("SELL", "Negative Sentiment"),
        (math.nan, math.nan, math.nan): ("HOLD", "No signal"),
        (math.nan, math.inf, None): ("SELL", "Price 5% above EMA"),
    }
    assert evaluate_rules(spark, rules, cases) == list(cases.values())


def test_tolerance_applies_to_default_rules_but_not_exact_rules(spark):
    just_above_threshold = [(70 + 1e-10, 100, None)]
    assert evaluate_rules(spark, DEFAULT_RULES, just_above_threshold)[0][0] == "HOLD"
    assert evaluate_rules(spark, EXACT_RULES, just_above_threshold)[0][0] == "SELL"


def test_non_recursive_and_recursive_emas(spark):
    ticks = make_dataframe(spark, "ticks", TICKS)
    assert values(compute_tick_emas(ticks), "ema", order="seq") == pytest.approx(
        [100, 50, 102, 111, 87, 104, 48, 130]
    )
    expected_recursive = [
        100,
        50,
        102,
        99.733333,
        99.768889,
        103.799704,
        48,
        107.293077,
    ]
    assert values(
        compute_tick_emas(ticks, recursive=True), "ema", order="seq"
    ) == pytest.approx(expected_recursive)


def test_signals_per_window(spark):
    signals = trading_signals(
        make_dataframe(spark, "ticks", TICKS),
        make_dataframe(spark, "news_scores", NEWS),
    )
    assert values(
        signals,
        "stock",
        "window_start",
        "moving_average",
        "rsi",
        "ema",
        "sentiment_score",
        "reason",
    ) == [
        ("A", at(0), 100, 50, 87, 0.8, "Positive Sentiment"),
        ("A", at(300), 130, 100, 130, None, "Overbought (RSI > 70)"),
        ("B", at(0), 50, 100, 50, None, "Overbought (RSI > 70)"),
        ("B", at(300), 35, 0, 48, None, "Oversold (RSI < 30)"),
    ]


def test_strategy_sets_window_period_and_thresholds(spark):
    strategy = Strategy(
        window=HOUR, period=3, rules=SignalRules(overbought=60, oversold=0, band=0.1)
    )
    signals = trading_signals(
        make_dataframe(spark, "ticks", TICKS),
        make_dataframe(spark, "news_scores", NEWS),
        strategy,
    )
    assert values(signals, "stock", "window_end", "ema", "reason") == [
        ("A", at(3600), 130, "Overbought (RSI > 60)"),
        ("B", at(3600), 42.5, "Price 10% below EMA"),
    ]


def test_null_price_interrupts_series(spark):
    ticks_with_nulls = make_dataframe(
        spark, "ticks", [*TICKS, tick(5, "A", 120, None), tick(3, "C", 20, None)]
    )
    first_window = window_indicators(ticks_with_nulls).where(
        F.col("window_start") == F.lit(at(0))
    )
    assert values(
        first_window,
        "stock_symbol",
        "moving_average",
        "avg_gain",
        "avg_loss",
        "rsi",
        "ema",
    ) == [
        ("A", 100, 6, 0, 100, 87),
        ("B", 50, 0, 0, 100, 50),
        ("C", None, 0, 0, 100, None),
    ]


def test_joined_indicators_match_single_aggregation(spark):
    ticks = make_dataframe(spark, "ticks", TICKS)
    indicators = window_indicators(ticks)
    joined = join_indicators(
        moving_average(ticks), indicators.select(*WINDOW_KEY, "rsi")
    )
    assert_same_rows(joined, indicators.select(*joined.columns))


def test_signal_stats_use_arrival_order_and_have_no_upper_time_bound(spark):
    signals = make_dataframe(spark, "signal_posts", SIGNALS)
    stats = history.signal_stats(signals, F.lit(at(7200)))
    assert values(stats, *stats.columns) == [
        ("A", 3, 1, 1, "r3"),
        ("B", 0, 0, 0, None),
        ("C", 1, 0, 0, "r6"),
    ]
    two_hour_stats = history.signal_stats(signals, F.lit(at(7200)), hours=2)
    assert values(two_hour_stats, "latest_reason", "total_signals") == [
        ("r4", 4),
        ("r5", 1),
        ("r6", 1),
    ]


def test_signal_counts_and_latest_signals(spark):
    signals = make_dataframe(spark, "signal_posts", SIGNALS)
    counts = history.count_signals(signals)
    assert values(counts, *counts.columns) == [("A", 2, 1), ("B", 0, 1), ("C", 0, 0)]
    assert values(history.latest_signals(signals), "reason") == ["r4", "r5", "r6"]
