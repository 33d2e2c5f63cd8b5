"""Test exactly-once delivery of JSON signals between pipeline stages, including after a mid-batch crash."""

import json
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.feeder import StreamingJobHarness
from tests.support import at, make_dataframe, inject_crash, values, write_archive
from tickloom.cli import main
from tickloom.operators.events import BAD_SYMBOL
from tickloom.sources.archive import read_tables
from tickloom.streaming.chains import DecideAndNotify, FeedToSubscribers
from tickloom.streaming.notification import SignalIngestion
from tickloom.streaming.settling import OUT_OF_ORDER, TOO_LATE
from tickloom.streaming.statistics import SignalAggregator

LISTED_STOCKS = [{"stock_symbol": "A"}]
SESSIONS = [{"session_id": 7, "connected_at": at(2), "disconnected_at": at(720)}]


def post(seq, seconds, body):
    return {
        "seq": seq,
        "received_at": at(seconds),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def make_tick_payload(seconds, close, symbol="A"):
    prices = dict.fromkeys(["opening_price", "closing_price", "high", "low"], close)
    return {
        "stock_symbol": symbol,
        "timestamp": at(seconds).timestamp(),
        "volume": 1,
        **prices,
    }


def crash_at_each_step(harness, rows, *crash_points):
    """Send the rows once, crash the job at each crash point in turn, then rerun it to completion."""
    for attempt, crash_point in enumerate(crash_points):
        with inject_crash(*crash_point), pytest.raises(StreamingQueryException):
            harness.send(*([] if attempt else [rows]))
    harness.send()


def test_json_signals_are_parsed_for_aggregation_or_quarantined(spark, tmp_path):
    valid_body = {
        "stock": "A",
        "action": "BUY",
        "reason": "",
        "timestamp": at(1.000001).timestamp(),
    }
    # All but the first two bodies are intentionally invalid.
    bodies = [
        valid_body,
        {**valid_body, "timestamp": "17e8"},
        {**valid_body, "stock": 1, "timestamp": "NaN"},
        json.dumps(valid_body) + "}",
    ]
    ingestion = SignalIngestion(spark, str(tmp_path / "intake"))
    posts = [post(n, n, body) for n, body in enumerate(bodies)]
    crash_at_each_step(
        StreamingJobHarness(ingestion, "indicator_posts"),
        posts,
        (ingestion.quarantine, "append"),
    )
    bad_fields = values(ingestion.result(), "bad_fields", order="seq")
    assert bad_fields == ["", "", "stock,timestamp", "stock,action,reason,timestamp"]
    assert values(ingestion.quarantine.read(), "body", order="seq")[1] == bodies[3]

    aggregator = SignalAggregator(spark, str(tmp_path / "aggregator"))
    aggregator.catch_up(ingestion.signals.stream())
    assert values(aggregator.result(), "stock", "buy_count") == [("A", 2)]
    assert values(aggregator.history.read(), "ts", order="seq")[0] == at(1.000001)


def test_signals_are_generated_delivered_and_counted_exactly_once(spark, tmp_path):
    def fail_on_subscriber_sell(message):
        signal = json.loads(message)
        assert isinstance(signal["timestamp"], float) and signal["reason"]
        if signal["action"] == "SELL" and signal["recipient"] == "7":
            raise ConnectionError("refused")

    def make_record(seq, rsi, **overrides):
        return post(
            seq,
            seq,
            {
                **make_tick_payload(seq, 1),
                "moving_avg": 1,
                "ema": 1,
                "rsi": rsi,
                **overrides,
            },
        )

    job = DecideAndNotify(
        make_dataframe(spark, "subscriber_sessions", SESSIONS),
        str(tmp_path),
        fail_on_subscriber_sell,
    )
    harness = StreamingJobHarness(job, "indicator_posts")
    harness.send([make_record(1, 10), make_record(2, None)])
    assert job.result().count() == 2
    second_batch = [
        make_record(3, 10, timestamp=1e300),
        make_record(4, 90),
        make_record(5, 10, timestamp="NaN"),
    ]
    crash_at_each_step(
        harness,
        second_batch,
        (job.dispatch.history, "append"),
        (job.dispatch.states, "apply"),
    )
    assert values(
        job.result(),
        "seq",
        "outcome",
        "action",
        "subscriber_count",
        "buy_count",
        "sell_count",
    ) == [
        (1, "delivered", "BUY", 0, 1, 0),
        (2, "rejected", None, None, None, None),
        (3, "delivered", "BUY", 1, 2, 0),
        (4, "delivered", "SELL", 0, 2, 1),
        (5, "failed", "BUY", None, None, None),
    ]
    assert values(job.dispatch.outbox.dead_letters(), "recipient", "seq") == [("7", 4)]
    assert values(job.dispatch.refused.read(), "seq", "bad_fields") == [
        (5, "timestamp")
    ]
    assert values(job.desk.latest.read(), "seq") == [5]


def test_feed_requests_produce_delivered_signals_without_news(spark, tmp_path):
    lookups = make_dataframe(spark, "listed_symbols", LISTED_STOCKS), make_dataframe(
        spark, "subscriber_sessions", SESSIONS
    )
    job = FeedToSubscribers(*lookups, str(tmp_path))
    harness = StreamingJobHarness(job, "feed_requests", file_format="json")
    signal_job = job.downstream
    requests = [
        post(1, 1, make_tick_payload(0.000001, 5)),
        post(2, 2, make_tick_payload(2, 5, "UNLISTED")),
        post(3, 3, make_tick_payload(3, "five")),
        post(4, 400, make_tick_payload(4, 5)),
        post(5, 420, make_tick_payload(420, 4)),
    ]
    crash_at_each_step(
        harness,
        requests,
        (job.ingestion.audit_log, "append"),
        (signal_job.dispatch.history, "append"),
    )
    columns = "window_start", "recipient", "action", "ts", "buy_count", "sell_count"
    first_window_rows = [
        (at(0), "7", "SELL", at(0.000001), None, None),
        (at(0), "aggregator", "SELL", at(0.000001), 0, 1),
    ]
    assert values(job.result(), *columns) == first_window_rows

    harness.landings["feed_requests"].put(
        make_dataframe(spark, "feed_requests", [post(6, 6, make_tick_payload(6, 5))])
    )
    harness.tell_time()
    assert values(job.result(), *columns) == [
        *first_window_rows,
        (at(300), "aggregator", "BUY", at(420), 1, 1),
    ]
    expected_errors = [
        BAD_SYMBOL,
        "Unusable data: bad closing_price",
        TOO_LATE,
        OUT_OF_ORDER,
    ]
    assert values(job.quarantined(), "error", order="seq") == expected_errors


def test_follow_command_runs_until_interrupted(spark, tmp_path, monkeypatch):
    def write_input_then_interrupt(*_):
        requests = [
            post(1, 0, make_tick_payload(0, 5)),
            post(2, 420, make_tick_payload(420, 4)),
        ]
        (tmp_path / "lines").write_text(
            "\n".join(json.dumps(row, default=datetime.isoformat) for row in requests)
        )
        (tmp_path / "lines").rename(tmp_path / "landing" / "lines.json")
        for query in spark.streams.active * 2:
            query.processAllAvailable()
        raise KeyboardInterrupt

    monkeypatch.setattr("tickloom.cli.build_session", lambda master: spark)
    data_dir = write_archive(
        tmp_path / "archive", listed_symbols=LISTED_STOCKS, subscriber_sessions=SESSIONS
    )
    with mock.patch.object(
        StreamingQuery, "awaitTermination", write_input_then_interrupt
    ):
        main(
            [
                "follow",
                str(tmp_path / "landing"),
                data_dir,
                str(tmp_path / "output"),
                "--every",
                "1",
            ]
        )
    lookups = read_tables(spark, data_dir, "listed_symbols", "subscriber_sessions")
    job = FeedToSubscribers(*lookups, str(tmp_path / "output"))
    assert values(job.result(), "recipient", "action") == [
        ("7", "SELL"),
        ("aggregator", "SELL"),
    ]
    assert not spark.streams.active
