"""Streaming jobs emit incrementally and recover from mid-batch failures without losing or duplicating rows."""

import json
import time
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.feeder import StreamingJobHarness
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_dataframe,
    run_sql,
    signal,
    inject_crash,
    tick,
    values,
)
from tickloom.functions.times import MINUTE, on_time
from tickloom.operators.history import count_signals
from tickloom.operators.signals import Strategy, trading_signals
from tickloom.schemas import NEWS, TABLES, TICK
from tickloom.sources.archive import read_table, read_tables
from tickloom.sources.landing import LandingZone, read_event_lines
from tickloom.streaming import results_sql
from tickloom.streaming.indicators import LiveEma, LiveIndicators, LiveMovingAverage
from tickloom.streaming.ingestion import EventPublisher, TickDeduplicator
from tickloom.streaming.monitors import (
    NewsVolume,
    OrderBursts,
    SlidingSentiment,
    StaleAlerts,
)
from tickloom.streaming.notification import ChangeAlerts, Notifier, SnapshotPublisher
from tickloom.streaming.replay import replay
from tickloom.streaming.settling import OUT_OF_ORDER
from tickloom.streaming.signals import LivePipeline, LiveSignals
from tickloom.streaming.statistics import SignalAggregator, SlidingSignalStats


def test_signal_is_emitted_once_when_window_closes(spark, tmp_path):
    job = LiveSignals(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "ticks", "news_scores")
    harness.send(
        [tick(1, "A", 0, 100.0), tick(2, "A", 419, 130.0)],
        [make_event(1, "A", 419, sentiment_score=0.9)],
    )
    assert job.result().isEmpty()

    out_of_order_ticks = [
        tick(3, "A", 299, 115.0, delay=120),
        tick(4, "A", 298, 1.0, delay=121),
        tick(5, "A", 600, 1.0, delay=-180),
    ]
    harness.send_but_stop_at(
        job.held,
        "replace",
        out_of_order_ticks,
        [make_event(2, "B", 420, sentiment_score=0.0)],
    )
    first_signal = (at(0), 107.5, 102, "Overbought (RSI > 70)")
    assert values(job.result(), "window_start", "moving_average", "ema", "reason") == [
        first_signal
    ]

    harness.tell_time()
    second_signal = (at(300), 130, 117, "Positive Sentiment")
    assert values(job.result(), "window_start", "moving_average", "ema", "reason") == [
        first_signal,
        second_signal,
    ]
    assert values(job.progress.read(), "feed", "too_late", "too_early") == [
        ("news_sentiment", 0, 0),
        ("tick", 1, 1),
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_signals_are_independent_of_micro_batch_boundaries(
    spark, odd_archive, tmp_path, batches
):
    feeds = read_tables(spark, odd_archive, "ticks", "news_scores")
    signals = replay(LiveSignals(spark, str(tmp_path)), *feeds, batches=batches)
    assert_same_rows(signals, run_sql(results_sql.LIVE_SIGNALS, odd_archive))


@pytest.mark.parametrize("kind", [LiveSignals, NewsVolume])
def test_empty_news_feed_does_not_block_replay(spark, tmp_path, kind):
    job, row_counts = kind(spark, str(tmp_path)), []
    ticks = [tick(n, "A", 60 * n, 1.0) for n in range(300)]
    feeds = {
        TICK: make_dataframe(spark, "ticks", ticks),
        NEWS: make_dataframe(spark, "news_scores", []),
    }

    def store_and_count(batch_df, load_id):
        kind.store(job, batch_df, load_id)
        row_counts.append((job.held.read().count(), job.result().count()))

    with mock.patch.object(job, "store", store_and_count):
        replay(job, *map(feeds.get, job.feeds), batches=3)
    assert len(row_counts) == 3 and all(buffered <= 8 for buffered, _ in row_counts)
    assert (
        kind is NewsVolume
        or 0 < row_counts[0][1] < row_counts[1][1] < row_counts[2][1] == 60
    )


def test_idle_feed_does_not_block_output_and_late_events_are_quarantined(
    spark, tmp_path
):
    job = LiveSignals(spark, str(tmp_path), idle_after=MINUTE)
    harness = StreamingJobHarness(job, "ticks", "news_scores")
    harness.send([tick(1, "A", 0, 1.0), tick(2, "A", 480, 1.0)])
    assert values(job.result(), "window_start") == [at(0)]
    harness.send(
        [tick(3, "A", 299, 2.0)], [make_event(4, "A", 10, sentiment_score=0.9)]
    )
    quarantined = values(job.quarantine.read(), "seq", "error", "body")
    assert [(seq, error) for seq, error, _ in quarantined] == [
        (3, OUT_OF_ORDER),
        (4, OUT_OF_ORDER),
    ]
    assert json.loads(quarantined[0][2])["closing_price"] == 2


def test_news_volume_appends_on_window_close_and_recovers_from_crash(spark, tmp_path):
    job = NewsVolume(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "news_scores", "ticks")
    ticks = [
        tick(1, "A", 0, 1.0, volume=2),
        tick(2, "A", 60, 1.0, volume=30),
        tick(3, "A", 200, 1.0, volume=400),
    ]
    harness.send_but_stop_at(
        job.held, "replace", [make_event(1, "A", 0), make_event(2, "A", 190)], ticks
    )
    assert values(job.result(), "seq", "tick_count", "volume") == [(1, 1, 2)]
    harness.tell_time()
    assert values(job.result(), "seq", "tick_count", "volume") == [
        (1, 1, 2),
        (2, 1, 400),
    ]


def test_sliding_sentiment_appends_on_window_close_and_recovers_from_crash(
    spark, tmp_path
):
    job = SlidingSentiment(spark, str(tmp_path), length=10 * MINUTE)
    news = [(0, 1.0, 0.75), (300, -1.0, 0.25), (850, 0.0, 1.0)]
    rows = [
        make_event(n, "A", time, sentiment_score=s, sentiment_magnitude=m)
        for n, (time, s, m) in enumerate(news)
    ]
    StreamingJobHarness(job, "news_scores").send_but_stop_at(job.table, "append", rows)
    assert values(job.result(), "window_start", "news_count", "weighted_score") == [
        (at(-300), 1, 1),
        (at(0), 2, 0.5),
    ]


def test_sliding_stats_update_each_batch_and_recover_from_crash(spark, tmp_path):
    job = SlidingSignalStats(spark, str(tmp_path), length=10 * MINUTE)
    harness = StreamingJobHarness(job, "signal_posts")
    columns = ("window_start", "total_signals", "buy_signals", "latest_reason")
    harness.send([signal(1, "A", "BUY", 300)])
    assert values(job.result(), *columns) == [
        (at(0), 1, 1, "r1"),
        (at(300), 1, 1, "r1"),
    ]
    with inject_crash(job.windows, "append", afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        harness.send([signal(2, "A", "SELL", 0)])
    harness.send()
    assert values(job.result(), *columns) == [
        (at(-300), 1, 0, "r2"),
        (at(0), 2, 1, "r2"),
        (at(300), 1, 1, "r1"),
    ]


def test_replay_resumes_after_crash_and_is_idempotent(spark, odd_archive, tmp_path):
    posts = read_table(spark, odd_archive, "signal_posts")
    job = SignalAggregator(spark, str(tmp_path))
    with inject_crash(job.states, "apply"), pytest.raises(StreamingQueryException):
        replay(job, posts, order="seq", batches=3)
    for _ in range(2):
        assert_same_rows(
            replay(job, posts, order="seq"),
            run_sql(results_sql.AGGREGATED_SIGNALS, odd_archive),
        )


def test_rejects_new_checkpoint_for_existing_tables(spark, tmp_path):
    job = ChangeAlerts(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "signal_posts")
    harness.send([signal(1, "A", "BUY")])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.catch_up(
            harness.landings["signal_posts"].stream(), checkpoint=str(tmp_path / "new")
        )


def test_live_signals_match_batch_signals_with_custom_strategy(
    spark, odd_archive, tmp_path
):
    strategy = Strategy(
        window=2 * MINUTE, period=40, recursive_ema=True, news_age=20 * MINUTE
    )
    feeds = read_tables(spark, odd_archive, "ticks", "news_scores")
    batch_signals = trading_signals(
        *(feed.where(on_time()) for feed in feeds), strategy
    )
    assert_same_rows(
        replay(LiveSignals(spark, str(tmp_path), strategy), *feeds, batches=3),
        batch_signals,
    )


def test_pipeline_recovers_from_crash_between_signal_and_counter_writes(
    spark, odd_archive, tmp_path
):
    job = LivePipeline(read_table(spark, odd_archive, "listed_symbols"), str(tmp_path))
    requests = run_sql("from feed_requests order by seq", odd_archive).to_pylist()
    harness = StreamingJobHarness(job, "feed_requests", file_format="json")
    harness.send_but_stop_at(job.states, "apply", requests[:900])
    harness.send(requests[900:])
    harness.tell_time()
    assert_same_rows(job.result(), run_sql(results_sql.PIPELINE_STATS, odd_archive))
    reasons = {error.split(":")[0] for error in values(job.quarantine.read(), "error")}
    assert reasons == {"Invalid data", "Unusable data", "Dropped"}


def test_ema_follows_event_time_order_across_crashes_and_gaps(spark, tmp_path):
    job = LiveEma(spark, str(tmp_path), period=3)
    harness = StreamingJobHarness(job, "ticks")
    harness.send([tick(1, "A", 0, 8.0), tick(2, "A", 200, 32.0)])
    assert values(job.result(), "seq", "ema") == [(1, 8)]
    harness.send_but_stop_at(
        job.progress,
        "replace",
        [tick(3, "A", 100, 16.0, delay=110), tick(4, "B", 9000, 1.0)],
    )
    harness.send([tick(5, "A", 99_000, 2.0), tick(6, "B", 99_121, 1.0)])
    assert values(job.result(), "seq", "ema") == [
        (1, 8),
        (2, 22),
        (3, 12),
        (4, 1),
        (5, 12),
    ]


def test_stale_alert_is_emitted_before_ticks_resume(spark, tmp_path):
    job = StaleAlerts(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "ticks")
    harness.send(
        [
            tick(1, "A", 0, 1.0),
            tick(2, "B", 0, 1.0),
            tick(3, "B", 600, 1.0),
            tick(4, "C", 721, 1.0),
        ]
    )
    assert values(job.result(), "stock_symbol", "alert_ts") == [("A", at(600))]
    harness.tell_time()
    assert values(job.result(), "stock_symbol", "alert_ts") == [("A", at(600))]


def test_order_burst_spans_batches_and_ends_when_session_gap_is_exceeded(
    spark, tmp_path
):
    job = OrderBursts(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "book_orders")
    # B's early order advances the watermark as far as possible while A's second order is still on time.
    harness.send([make_event(1, "A", 0), make_event(2, "B", 300, delay=-120)])
    harness.send(
        [
            make_event(3, "A", 60, delay=120),
            make_event(4, "A", 120.000001, delay=60),
            make_event(5, "B", 1000),
        ]
    )
    bursts = values(job.result().where("stock_symbol = 'A'"), "first_ts", "order_count")
    assert bursts == [(at(0), 2), (at(120.000001), 1)]
    assert all(spark.conf.get(name) != value for name, value in job.settings.items())


def test_ticks_are_deduplicated_when_stored_batch_is_retried(spark, tmp_path):
    job = TickDeduplicator(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "ticks")
    with inject_crash(job.table, "append", afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        harness.send([tick(1, "A", 0, 0.0), tick(2, None, 0, None)])
    harness.send(
        [
            tick(3, "A", 0, -0.0, delay=60),
            tick(4, None, 0, None, delay=60),
            tick(5, "A", 0, 2.0, delay=60),
        ]
    )
    assert values(job.result(), "stock_symbol", "closing_price") == [
        (None, None),
        ("A", 0.0),
        ("A", 2.0),
    ]


def test_late_tick_updates_moving_average(spark, tmp_path):
    job = LiveMovingAverage(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "ticks")
    harness.send([tick(1, "A", 0, 1.0), tick(2, "A", 900_000, 5.0)])
    harness.send_but_stop_at(job.table, "append", [tick(3, "A", 1, 3.0, delay=900_000)])
    assert values(job.result(), "window_start", "moving_average") == [
        (at(0), 2.0),
        (at(900_000), 5.0),
    ]


def test_live_indicators_consume_topic_and_tolerate_delivery_failure(spark, tmp_path):
    def fail_on_symbol_b(message):
        if json.loads(message)["stock_symbol"] == "B":
            raise ConnectionError("refused")

    def make_request(seq, symbol, seconds, close):
        prices = dict.fromkeys(["opening_price", "closing_price", "high", "low"], close)
        body = {
            "stock_symbol": symbol,
            "timestamp": at(seconds).timestamp(),
            "volume": 1,
            **prices,
        }
        return {"seq": seq, "received_at": at(seq), "body": json.dumps(body)}

    listed_symbols = make_dataframe(
        spark, "listed_symbols", [{"stock_symbol": "A"}, {"stock_symbol": "B"}]
    )
    publisher = EventPublisher(listed_symbols, str(tmp_path / "ingestion"))
    job = LiveIndicators(spark, str(tmp_path / "indicators"), fail_on_symbol_b)
    harness = StreamingJobHarness(publisher, "feed_requests")
    initial_requests = [
        make_request(1, "A", 0, 10),
        make_request(2, "A", 300, 20),
        make_request(3, "A", 600, 30),
        make_request(4, "B", 0, 1),
    ]
    for requests in (initial_requests, [make_request(5, "A", 1, 40)]):
        harness.send(requests)
        job.catch_up(publisher.ingestion.topic.stream())
    assert values(job.result(), "moving_average", "rsi", order="window_start") == [
        (25, 100),
        (20, 0),
        (30, 100),
    ]
    assert values(job.outlet.delivered(), "window_start") == [
        at(0),
        at(0),
        at(300),
        at(300),
        at(600),
    ]
    assert values(job.outlet.dead_letters(), "stock_symbol") == ["B"]


def test_raw_json_lines_are_read_identically_in_batch_and_streaming(spark, tmp_path):
    valuation = {
        "data_type": "market_data",
        "stock_symbol": "A",
        "timestamp": 1,
        "market_cap": 1,
        "pe_ratio": 1,
    }
    (tmp_path / "lines" / "north").mkdir(parents=True)
    # The second line is intentionally malformed, and both lines are duplicated.
    (tmp_path / "lines" / "north" / "events.txt").write_text(
        2 * (json.dumps({"seq": 7, **valuation}) + "\n{oops\n")
    )
    job = EventPublisher(
        make_dataframe(spark, "listed_symbols", [{"stock_symbol": "A"}]),
        str(tmp_path / "out"),
    )
    job.catch_up(read_event_lines(spark.readStream, str(tmp_path / "lines")))
    assert values(job.ingestion.audit_log.read(), "sender", "kind") == 2 * [
        ("north", "market_data")
    ]
    assert 7 in values(job.ingestion.audit_log.read(), "seq")
    batch_seqs = values(read_event_lines(spark.read, str(tmp_path / "lines")), "seq")
    assert (
        values(job.ingestion.answers(), "seq") == batch_seqs
        and len(set(batch_seqs)) == 4
    )


def test_snapshots_are_complete_and_throttled_to_one_per_second(spark, tmp_path):
    job = SnapshotPublisher(spark, str(tmp_path))
    published = []
    landing = LandingZone(spark, str(tmp_path / "in"), TABLES["signal_posts"])
    for row in (
        signal(1, "A", "BUY", 9),
        signal(2, "B", "SELL", 9),
        signal(3, "A", "HOLD", 0),
    ):
        landing.put(make_dataframe(spark, "signal_posts", [row]).coalesce(1))

    def record_snapshot(df, load_id):
        published.append((time.monotonic(), values(df, "stock", "action")))

    with mock.patch.object(job.table, "replace", record_snapshot):
        job.catch_up(landing.stream(files_per_batch=1))
    times, snapshots = zip(*published)
    assert snapshots == (
        [("A", "BUY")],
        [("A", "BUY"), ("B", "SELL")],
        [("A", "HOLD"), ("B", "SELL")],
    )
    assert all(later - earlier > 0.99 for earlier, later in pairwise(times))


def test_count_signals_runs_as_native_streaming_aggregation(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "in"), TABLES["signal_posts"])
    landing.put(
        make_dataframe(
            spark,
            "signal_posts",
            [signal(1, "A", "BUY"), signal(2, "A", "BUY"), signal(3, "B", "HOLD")],
        )
    )
    writer = (
        count_signals(landing.stream())
        .writeStream.outputMode("complete")
        .trigger(availableNow=True)
    )
    writer.start(
        format="memory", queryName="counters", checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert values(spark.table("counters"), "stock", "buy_count", "sell_count") == [
        ("A", 2, 0),
        ("B", 0, 0),
    ]


def test_subscribers_are_notified_when_aggregator_delivery_fails(spark, tmp_path):
    def fail_on_sell(message):
        if json.loads(message)["action"] == "SELL":
            raise ConnectionError("refused")

    session = {"session_id": 7, "connected_at": at(2), "disconnected_at": at(4)}
    job = Notifier(
        make_dataframe(spark, "subscriber_sessions", [session]),
        str(tmp_path),
        fail_on_sell,
    )
    signals = [
        signal(n, "A", action, n)
        for n, action in enumerate(["BUY", "SELL", None, "HOLD"], start=1)
    ]
    StreamingJobHarness(job, "signal_posts").send_but_stop_at(
        job.quarantine, "append", signals
    )
    assert values(job.result(), "session_id", "seq") == [(7, 2)]
    assert values(job.aggregator.offered(), "seq", "outcome") == [
        (1, "delivered"),
        (2, "failed"),
        (4, "delivered"),
    ]
    assert values(job.quarantine.read(), "seq", "missing_fields") == [(3, "action")]


def test_last_action_state_is_recovered_after_crash(spark, tmp_path):
    job = ChangeAlerts(spark, str(tmp_path))
    harness = StreamingJobHarness(job, "signal_posts")
    harness.send_but_stop_at(
        job.standing, "replace", [signal(1, "A", "BUY"), signal(2, "A", "BUY")]
    )
    harness.send([signal(3, "A", "BUY"), signal(4, "A", "HOLD")])
    assert values(job.result(), "seq", "previous_action") == [(1, None), (4, "BUY")]


def test_aggregator_serves_stats_while_running(spark, tmp_path):
    job = SignalAggregator(spark, str(tmp_path))
    landing = LandingZone(spark, str(tmp_path / "in"), TABLES["signal_posts"])
    query = job.start(landing.stream())
    try:
        for rows in (
            [signal(1, "A", "BUY", 0), signal(2, "B", "SELL", 0)],
            [signal(3, "A", "SELL", 90_000)],
        ):
            landing.put(make_dataframe(spark, "signal_posts", rows))
            query.processAllAvailable()
        stats = job.stats(F.lit(at(90_000)))
        assert values(stats, *stats.columns) == [
            ("A", 1, 0, 1, "r3"),
            ("B", 0, 0, 0, None),
        ]
    finally:
        query.stop()
    assert values(job.result(), *job.result().columns) == [
        ("A", 1, 1, 2),
        ("B", 0, 1, 1),
    ]
