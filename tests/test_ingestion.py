"""Tests for validation, publishing and the wire format, using synthetic valid and malformed payloads."""

import json
import math
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_dataframe, records, run_sql, values
from tickloom.operators.events import BAD_SYMBOL, validate_events, parse_messages
from tickloom.operators.records import validate_indicator_records
from tickloom.plans.ingestion import (
    FeedTables,
    Ingestion,
    load_feed_tables,
    replay_feeds_to_topic,
)
from tickloom.plans.signals import SignalBackfill
from tickloom.schemas import FEED_TABLES, MACRO, POSTS_SCHEMA, TICK
from tickloom.sources.topics import from_kafka_records, to_kafka_records

ENVELOPE = {"stock_symbol": "ACME", "timestamp": 1704067200.5}
SAMPLE_TICK = {
    **ENVELOPE,
    "opening_price": 100,
    "closing_price": 101,
    "high": 102,
    "low": 99,
    "volume": 5000,
}
SAMPLE_READING = {
    "timestamp": 1,
    "data_type": "economic_indicator",
    "indicator_name": "Growth",
    "value": 2,
}


def omit_keys(fields, *keys):
    return {key: value for key, value in fields.items() if key not in keys}


def requests(spark, bodies):
    payloads = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return make_dataframe(
        spark,
        "feed_requests",
        ({"seq": n, "received_at": at(n), "body": p} for n, p in enumerate(payloads)),
    )


def listed(spark):
    return make_dataframe(
        spark,
        "listed_symbols",
        [{"stock_symbol": symbol} for symbol in ("ACME", "ACME", "404")],
    )


def test_validation_reports_first_failed_check(spark):
    bad_symbol = "missing or invalid stock_symbol"
    cases = [
        (SAMPLE_TICK, None),
        ({**SAMPLE_TICK, "extra": {"data_type": 1}}, None),
        ({**SAMPLE_TICK, "timestamp": None, "volume": "abc", "low": -1}, None),
        ({**SAMPLE_TICK, "stock_symbol": "404"}, None),
        ({**SAMPLE_READING, **ENVELOPE}, None),
        ("{x", "not a JSON object"),
        ([SAMPLE_TICK], "not a JSON object"),
        ({}, "missing timestamp"),
        (
            {**omit_keys(SAMPLE_TICK, "timestamp"), "stock_symbol": "XXXX"},
            "missing timestamp",
        ),
        *(
            ({**SAMPLE_TICK, "stock_symbol": symbol}, bad_symbol)
            for symbol in ("acme", "ACME ", None, 404, ["ACME"])
        ),
        (omit_keys(SAMPLE_TICK, "stock_symbol"), bad_symbol),
        (SAMPLE_READING, bad_symbol),
        *(
            ({**SAMPLE_TICK, "data_type": kind}, "unknown data_type")
            for kind in ("tick", None, 3, "Order_Book")
        ),
        (omit_keys(SAMPLE_TICK, "high", "volume"), "missing high"),
        (
            {**ENVELOPE, "data_type": "order_book", "order_type": "buy"},
            "missing price for order_book",
        ),
        (
            {**ENVELOPE, "data_type": "market_data"},
            "missing market_cap for market_data",
        ),
        (
            {**ENVELOPE, **omit_keys(SAMPLE_READING, "value")},
            "missing value for economic_indicator",
        ),
        (
            {**ENVELOPE, "data_type": "news_sentiment"},
            "missing sentiment_score for news_sentiment",
        ),
    ]
    validated_df = validate_events(
        requests(spark, [body for body, _ in cases]), listed(spark)
    )
    assert values(validated_df, "error", order="seq") == [
        error and f"Invalid data: {error}" for _, error in cases
    ]


def test_validation_uses_sort_merge_join_above_broadcast_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("tickloom.operators.frames.BROADCAST_ROWS", 1)
    validated_df = validate_events(
        requests(spark, [SAMPLE_TICK, {**SAMPLE_TICK, "stock_symbol": "XXXX"}, "{"]),
        listed(spark),
    )
    validated_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert values(validated_df, "failed_check", order="seq") == [
        None,
        "symbol",
        "not_object",
    ]


def test_symbol_is_required_unless_kind_is_exempt(spark):
    requests_df = requests(
        spark,
        [
            SAMPLE_READING,
            omit_keys(SAMPLE_TICK, "stock_symbol"),
            {"timestamp": 1, "data_type": None},
        ],
    )
    validated_df = validate_events(
        requests_df, listed(spark), symbol_exempt_kinds=[MACRO]
    )
    assert values(validated_df, "failed_check", order="seq") == [
        None,
        "symbol",
        "symbol",
    ]


def test_ingestion_publishes_audits_and_quarantines_idempotently(spark, tmp_path):
    body = json.dumps({**SAMPLE_TICK, "note": "größer"}, ensure_ascii=False)
    ingestion = Ingestion(listed(spark), str(tmp_path))
    for _ in range(2):
        ingestion.apply(requests(spark, [body, "{}"]), "monday")
    assert values(ingestion.topic.read(), "message_key", "payload") == [
        ("ACME", body.encode())
    ]
    assert values(ingestion.audit_log.read(), "seq", "body") == [(0, body)]
    assert values(ingestion.quarantine.read(), "body", "error") == [
        ("{}", "Invalid data: missing timestamp")
    ]
    assert values(parse_messages(ingestion.topic.read()), "ts", "volume") == [
        (at(0.5), 5000)
    ]


def test_feed_tables_store_typed_values_by_event_date(spark, tmp_path):
    bodies = [
        {**SAMPLE_TICK, "low": "n/a"},
        SAMPLE_READING,
        {**SAMPLE_TICK, "timestamp": -1},
        {**SAMPLE_TICK, "stock_symbol": "acme"},
    ]
    feeds = FeedTables(listed(spark), str(tmp_path))
    feeds.apply(requests(spark, bodies), "monday")
    ticks = feeds.tables[TICK].read()
    readings = feeds.tables[MACRO].read()
    assert values(ticks, *ticks.columns) == [
        (0, at(0), at(0.5), "ACME", 100, 101, 102, None, 5000, date(2024, 1, 1))
    ]
    assert values(readings, "seq", "indicator_name", "value", "event_date") == [
        (1, "Growth", 2, date(1970, 1, 1))
    ]
    assert values(feeds.quarantine.read(), "seq", "error") == [
        (2, "Unusable data: bad timestamp"),
        (3, BAD_SYMBOL),
    ]


def test_backfill_partitions_signals_by_date_and_quarantines_idempotently(
    spark, tmp_path
):
    next_day_tick = {
        **SAMPLE_TICK,
        "timestamp": at(86_400).timestamp(),
        "closing_price": 100,
    }
    bodies = [
        SAMPLE_TICK,
        next_day_tick,
        {**SAMPLE_TICK, "closing_price": None},
        SAMPLE_READING,
    ]
    backfill = SignalBackfill(listed(spark), str(tmp_path))
    for _ in range(2):
        signals = backfill.run(requests(spark, bodies))
        assert values(signals, "window_start", "action") == [
            (at(0), "SELL"),
            (at(86_400), "BUY"),
        ]
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("signals/*/*/event_date=*")
    )
    assert partition_dirs == ["event_date=2024-01-01", "event_date=2024-01-02"]
    assert values(backfill.quarantine.read(), "error", order="seq") == [
        "Unusable data: bad closing_price",
        BAD_SYMBOL,
    ]


def test_load_feed_tables_is_idempotent(spark, odd_archive, tmp_path):
    first_result = load_feed_tables(spark, odd_archive, str(tmp_path)).toArrow()
    files = set(tmp_path.rglob("*"))
    assert_same_rows(load_feed_tables(spark, odd_archive, str(tmp_path)), first_result)
    assert set(tmp_path.rglob("*")) == files


def test_indicator_validation_reports_missing_and_mistyped_fields(spark):
    record = {**SAMPLE_TICK, "moving_avg": 1, "ema": 1, "rsi": 1}
    cases = [
        (
            {**record, "volume": 5.0, "quantity": "5.0", "ema": "NaN", "price": None},
            "",
            "",
        ),
        ({**omit_keys(record, "moving_avg"), "moving_average": 2}, "", ""),
        ({**record, "moving_average": "ignored"}, "", ""),
        ({**record, "moving_avg": None, "moving_average": 2}, "moving_avg", ""),
        ({**omit_keys(record, "moving_avg"), "moving_average": "x"}, "", "moving_avg"),
        ({**record, "volume": 5.7, "quantity": "NaN"}, "", "volume,quantity"),
        (
            {**omit_keys(record, "rsi", "low"), "stock_symbol": 404, "high": True},
            "low,rsi",
            "stock_symbol,high",
        ),
    ]
    validated_df = validate_indicator_records(
        requests(spark, [body for body, *_ in cases])
    )
    actual = values(
        validated_df, "valid", "missing_fields", "mistyped_fields", order="seq"
    )
    assert actual == [
        (not (missing or mistyped), missing, mistyped) for _, missing, mistyped in cases
    ]


def test_integer_fields_parse_losslessly_or_are_flagged_as_mistyped(spark):
    large_int = 2**53 + 1
    cases = {
        f"{large_int}": large_int,
        f'"{large_int}"': large_int,
        f"{large_int}.0": large_int,
        '"5e2"': 500,
        "1e3": 1000,
        f"{2**63 - 1}": 2**63 - 1,
    }
    cases |= dict.fromkeys(
        ["1e30", f"{2**63}", "4503599627370497.5", "1e-30", '"1,000"', "true"]
    )
    record = json.dumps(
        {**omit_keys(SAMPLE_TICK, "volume"), "moving_avg": 1, "ema": 1, "rsi": 1}
    )
    bodies = [f'{record[:-1]}, "volume": {text}}}' for text in cases]
    posts = make_dataframe(
        spark, POSTS_SCHEMA, [{"seq": n, "body": body} for n, body in enumerate(bodies)]
    )
    actual = values(
        validate_indicator_records(posts), "volume", "mistyped_fields", order="seq"
    )
    assert actual == [(volume, "" if volume else "volume") for volume in cases.values()]


def test_replayed_messages_match_archived_rows(spark, odd_archive):
    published = records(replay_feeds_to_topic(spark, odd_archive))
    messages = {(row["kind"], row["seq"]): row for row in published}
    assert len(messages) == len(published)
    for kind, table in FEED_TABLES.items():
        archive_sql = f"select distinct * exclude (received_at) replace (epoch_us(ts) as ts) from {table}"
        for row in records(run_sql(archive_sql, odd_archive)):
            message = messages.pop((kind, row.pop("seq")))
            epoch_micros = row.pop("ts")
            payload = json.loads(message["message"])
            epoch_seconds = json.loads(message["message"], parse_float=Decimal)[
                "timestamp"
            ]
            assert (
                None if epoch_seconds is None else epoch_seconds * 10**6
            ) == epoch_micros
            assert payload.pop("data_type", TICK) == kind
            assert message["message_key"] == row.get(
                "stock_symbol", row.get("indicator_name")
            )
            non_finite_as_null = {
                name: None
                for name, v in row.items()
                if isinstance(v, float) and not math.isfinite(v)
            }
            assert omit_keys(payload, "timestamp") == row | non_finite_as_null
    assert not messages


def test_messages_round_trip_through_kafka_records(spark):
    posts = make_dataframe(
        spark,
        POSTS_SCHEMA,
        [
            {"seq": n, "received_at": at(n), "body": json.dumps(SAMPLE_TICK)}
            for n in range(4)
        ],
    )
    produced_df = to_kafka_records(
        posts.withColumns({"message": F.col("body"), "message_key": F.lit("ACME")}),
        "monday",
    )
    assert set(values(produced_df, "key")) == {b"ACME"}
    positions = [
        {"partition": partition, "offset": offset}
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    kafka_records = [
        {**position, "timestamp": at(9), "value": value}
        for position, value in zip(positions, values(produced_df, "value"))
    ]
    schema = "partition bigint, offset bigint, timestamp timestamp, value binary"
    consumed_df = from_kafka_records(make_dataframe(spark, schema, kafka_records))
    assert len(set(values(consumed_df, "seq"))) == 4
    assert (
        values(parse_messages(consumed_df), "stock_symbol", "closing_price")
        == [("ACME", 101.0)] * 4
    )
