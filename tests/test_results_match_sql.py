"""Tests comparing every SQL-expressible job with its reference query run in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_sql, sample_archive
from tickloom.models import periods, periods_sql
from tickloom.plans import (
    backtests,
    backtests_sql,
    cache,
    cache_sql,
    charts,
    charts_sql,
    context,
    context_sql,
    history,
    history_sql,
    indicators,
    indicators_sql,
    ingestion,
    ingestion_sql,
    market,
    market_sql,
    performance,
    performance_sql,
    quality,
    quality_sql,
    retention,
    retention_sql,
    signals,
    signals_sql,
)
from tickloom.streaming import chains, monitors, notification, results_sql, statistics
from tickloom.streaming import indicators as live_indicators
from tickloom.streaming import ingestion as live_ingestion
from tickloom.streaming import signals as live_signals

JOBS = {
    ingestion.ingest_feed: ingestion_sql.INGEST_FEED,
    ingestion.load_feed_tables: ingestion_sql.LOAD_FEED_TABLES,
    ingestion.parse_topic_events: ingestion_sql.PARSE_TOPIC_EVENTS,
    ingestion.merge_feeds: ingestion_sql.MERGE_FEEDS,
    cache.cache_upsert: cache_sql.CACHE_UPSERT,
    cache.approx_hot_cache_keys: cache_sql.HOT_CACHE_KEYS,
    indicators.tick_price_changes: indicators_sql.TICK_PRICE_CHANGES,
    indicators.ema_one_step: indicators_sql.EMA_ONE_STEP,
    indicators.ema_recursive: indicators_sql.EMA_RECURSIVE,
    indicators.moving_average: indicators_sql.MOVING_AVERAGE,
    indicators.trailing_average: indicators_sql.TRAILING_AVERAGE,
    indicators.window_rsi: indicators_sql.WINDOW_RSI,
    indicators.indicator_table: indicators_sql.INDICATOR_TABLE,
    indicators.mixed_feed_indicators: indicators_sql.MIXED_FEED_INDICATORS,
    indicators.indicator_revisions: indicators_sql.INDICATOR_REVISIONS,
    indicators.indicator_backfill_merge: indicators_sql.INDICATORS_WITH_COUNTS,
    signals.trading_signals: signals_sql.TRADING_SIGNALS,
    signals.recursive_ema_signals: signals_sql.RECURSIVE_EMA_SIGNALS,
    signals.feed_to_signals: signals_sql.FEED_TO_SIGNALS,
    signals.generate_signals: signals_sql.GENERATE_SIGNALS,
    signals.check_indicator_records: signals_sql.CHECK_INDICATOR_RECORDS,
    signals.rejected_signals: signals_sql.REJECTED_SIGNALS,
    signals.forward_signals: signals_sql.FORWARD_SIGNALS,
    signals.build_indicator_records: signals_sql.INDICATOR_RECORDS,
    signals.ema_variant_signals: signals_sql.EMA_VARIANT_SIGNALS,
    signals.signal_rule_conflicts: signals_sql.SIGNAL_RULE_CONFLICTS,
    history.signal_stats: history_sql.SIGNAL_STATS,
    history.recent_signals: history_sql.RECENT_SIGNALS,
    history.signal_counts: history_sql.SIGNAL_COUNTS,
    history.latest_signal: history_sql.LATEST_SIGNAL,
    history.signal_stats_backfill: history_sql.HOURLY_SIGNAL_STATS,
    history.signal_history: history_sql.SIGNAL_HISTORY,
    history.signal_history_pages: history_sql.SIGNAL_HISTORY_PAGES,
    history.signal_runs: history_sql.SIGNAL_RUNS,
    history.signal_rollup: history_sql.SIGNAL_ROLLUP,
    history.signal_state_merge: history_sql.SIGNAL_STATES,
    backtests.signal_hit_rates: backtests_sql.SIGNAL_HIT_RATES,
    backtests.signal_round_trips: backtests_sql.SIGNAL_ROUND_TRIPS,
    backtests.rsi_threshold_sweep: backtests_sql.RSI_THRESHOLD_SWEEP,
    quality.reject_report: quality_sql.REJECT_REPORT,
    quality.feed_schema_drift: quality_sql.FEED_SCHEMA_DRIFT,
    quality.clean_tick_archive: quality_sql.TICK_VERDICTS,
    quality.clip_bad_prints: quality_sql.BAD_PRINTS,
    quality.out_of_order_profile: quality_sql.OUT_OF_ORDER_PROFILE,
    charts.ohlcv_bars: charts_sql.OHLCV_BARS,
    charts.gap_filled_closes: charts_sql.GAP_FILLED_CLOSES,
    charts.volatility_bands: charts_sql.VOLATILITY_BANDS,
    charts.average_crossovers: charts_sql.AVERAGE_CROSSOVERS,
    charts.macd: charts_sql.MACD,
    charts.smoothed_rsi: charts_sql.SMOOTHED_RSI,
    performance.daily_performance: performance_sql.DAILY_PERFORMANCE,
    performance.max_drawdown: performance_sql.MAX_DRAWDOWN,
    performance.top_movers: performance_sql.TOP_MOVERS,
    performance.price_move_alerts: performance_sql.PRICE_MOVE_ALERTS,
    context.asof_sentiment: context_sql.ASOF_SENTIMENT,
    context.asof_macro_context: context_sql.ASOF_MACRO_CONTEXT,
    context.news_price_reaction: context_sql.NEWS_PRICE_REACTION,
    context.fit_sentiment_impact: context_sql.SENTIMENT_IMPACT,
    context.order_flow_imbalance: context_sql.ORDER_FLOW_IMBALANCE,
    context.order_price_levels: context_sql.ORDER_PRICE_LEVELS,
    context.fundamentals_history_merge: context_sql.VALUATION_VERSIONS,
    market.stock_overview: market_sql.STOCK_OVERVIEW,
    market.market_index: market_sql.MARKET_INDEX,
    market.market_beta: market_sql.MARKET_BETA,
    market.correlated_peers: market_sql.CORRELATED_PEERS,
    market.comovement_groups: market_sql.COMOVEMENT_GROUPS,
    live_ingestion.stream_publish_events: results_sql.PUBLISHED_EVENTS,
    live_ingestion.stream_dedupe_ticks: results_sql.DISTINCT_TICKS,
    live_indicators.stream_indicators: results_sql.TOPIC_INDICATORS,
    live_indicators.stream_moving_average: indicators_sql.MOVING_AVERAGE,
    live_indicators.stream_ema_recursive: results_sql.LIVE_EMA,
    live_signals.stream_signals: results_sql.LIVE_SIGNALS,
    live_signals.stream_feed_to_stats: results_sql.PIPELINE_STATS,
    notification.notify_subscribers: results_sql.SUBSCRIBER_MESSAGES,
    notification.stream_signal_snapshot: results_sql.SIGNAL_SNAPSHOT,
    notification.stream_signal_changes: results_sql.SIGNAL_CHANGES,
    statistics.stream_aggregate_signals: results_sql.AGGREGATED_SIGNALS,
    statistics.stream_sliding_signal_stats: results_sql.SLIDING_SIGNAL_STATS,
    monitors.stream_order_bursts: results_sql.ORDER_BURSTS,
    monitors.stream_sliding_sentiment: results_sql.SLIDING_SENTIMENT,
    monitors.stream_stale_alerts: results_sql.STALE_ALERTS,
    monitors.stream_news_volume: results_sql.NEWS_VOLUME,
    chains.stream_feed_to_subscribers: results_sql.RECEIVED_SIGNALS,
    chains.stream_decide_and_notify: results_sql.POST_OUTCOMES,
    retention.tick_retention: retention_sql.RETAINED_TICKS,
    periods.fit_ema_period: periods_sql.BEST_EMA_PERIODS,
}

MAIN_PIPELINE = [
    ingestion.ingest_feed,
    live_indicators.stream_indicators,
    signals.generate_signals,
    signals.trading_signals,
    notification.notify_subscribers,
    history.signal_stats,
]


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_edge_case_data_with_many_slices(
    spark, odd_archive, slice_size, job
):
    slice_size(100)
    expected = run_sql(JOBS[job], odd_archive)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_archive), expected)


@pytest.mark.parametrize("job", MAIN_PIPELINE)
def test_matches_sql_on_sample_archive(spark, job):
    data_dir = sample_archive("0.01")
    assert_same_rows(job(spark, data_dir), run_sql(JOBS[job], data_dir))
