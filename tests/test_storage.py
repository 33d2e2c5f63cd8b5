"""Stored tables apply each load exactly once, even when a load fails partway through."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_event,
    make_dataframe,
    signal,
    inject_crash,
    tick,
    values,
    write_archive,
)
from tickloom.execution import RollingMaterializer
from tickloom.plans.cache import CacheTable
from tickloom.plans.context import ValuationHistory
from tickloom.plans.history import SignalStateStore, signal_state_merge
from tickloom.plans.indicators import IndicatorStore
from tickloom.plans.retention import TickStore
from tickloom.plans.signals import SignalProcessor, forward_signals
from tickloom.schemas import POSTS_SCHEMA
from tickloom.sources import folders
from tickloom.sources.archive import read_table
from tickloom.sources.delivery import HttpSender, DeliverySink
from tickloom.sources.folders import (
    CHECKPOINT_DIR_KEY,
    read_json_file,
    create_temp_folder,
    write_json_file,
)
from tickloom.sources.loads import ArchiveChangedError
from tickloom.sources.tables import AppendTable, MergeTable, partition_by_date
from tickloom.streaming.notification import stream_signal_changes

DAY = 86_400
SCHEMA = "seq bigint, stock_symbol string, ts timestamp, closing_price double"


def ticks(spark, *rows):
    return make_dataframe(spark, "ticks", [tick(*row) for row in rows])


def list_partition_dates(table_dir, load_id):
    return sorted(
        path.name.removeprefix("event_date=")
        for path in table_dir.glob(f"load={load_id}/*/event_date=*")
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_append_is_atomic_and_idempotent(spark, tmp_path, file_format):
    table = AppendTable(
        spark,
        str(tmp_path / "odd [name] {a,b}"),
        SCHEMA,
        partition_by_date("ts"),
        file_format,
    )
    df = ticks(spark, (1, "A", 0.000001, 1.5), (2, None, DAY, None))
    with pytest.raises(Exception, match="lost"):
        table.append(
            df.withColumn(
                "seq", F.when(F.col("seq") == 1, 1).otherwise(F.raise_error("lost"))
            ),
            "load",
        )
    assert not table.has("load") and table.read().isEmpty()
    table.append(df, "load")
    table.append(df, "load")
    table.append(df.limit(0), "empty_load")
    assert values(table.read(), *table.columns) == [
        (1, "A", at(0.000001), 1.5),
        (2, None, at(DAY), None),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, partition_by_date("ts"))
    table.upsert(
        ticks(spark, (1, "A", 0, 1.0), (2, "A", DAY, 2.0), (3, "A", DAY, 3.0)),
        "b",
        ["seq"],
    )
    table.upsert(ticks(spark, (2, "A", DAY, 20.0), (4, "A", DAY, 4.0)), "a", ["seq"])
    assert values(table.read(), "seq", "closing_price") == [
        (1, 1.0),
        (2, 20.0),
        (3, 3.0),
        (4, 4.0),
    ]
    assert list_partition_dates(tmp_path, "a") == ["2024-01-02"]
    (obsolete,) = table.obsolete_folders()
    assert "load=b/" in obsolete and obsolete.endswith("event_date=2024-01-02")


def test_reads_latest_committed_version_after_failed_write(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint")
    for version in range(12):
        table.replace(
            spark.range(version, version + 1, numPartitions=1), f"load-{99 - version}"
        )
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(1).select(F.raise_error("lost").cast("bigint").alias("id")),
            "failing",
        )
    assert values(table.read(), "id") == [11]
    assert len(table.obsolete_folders()) == 10


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    MergeTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), "earlier_run")
    table = MergeTable(spark, str(tmp_path), "id bigint", grace_loads=1)
    for load_id in "abcda":
        table.replace(spark.range(ord(load_id), ord(load_id) + 1), load_id)
    assert values(table.read(), "id") == [ord("d")]
    assert [folder.split("/")[-2] for folder in table.obsolete_folders()] == [
        "load=c",
        "load=earlier_run",
    ]


def test_temp_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_temp_folder(spark).startswith(checkpoint_dir.rstrip("/"))


def test_rolling_materializer_retains_only_latest_results(spark):
    materializer = RollingMaterializer(keep=2)
    files = [
        materializer(spark.range(1, numPartitions=1)).inputFiles()[0] for _ in range(4)
    ]
    assert [Path(urlsplit(file).path).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]


def test_json_file_is_overwritten_when_plain_rename_fails(spark, tmp_path):
    path = str(tmp_path / "note")
    write_json_file(spark, path, "old")
    file_system, target = folders._locate_unchecked(spark, path)
    failing_fs = mock.Mock(wraps=file_system, **{"rename.return_value": False})
    with mock.patch.object(
        folders, "_locate_unchecked", return_value=(failing_fs, target)
    ):
        write_json_file(spark, path, {"new": "ö"})
    assert read_json_file(spark, path) == {"new": "ö"}


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        create_temp_folder(cluster_session)


def test_late_tick_updates_its_window_and_next_window_across_gap(spark, tmp_path):
    store = IndicatorStore(spark, str(tmp_path))
    store.apply(
        ticks(
            spark,
            (1, "A", 0, 100.0),
            (2, "A", 2 * DAY, 115.0),
            (3, "A", 3 * DAY, 130.0),
        ),
        "first",
    )
    late_ticks = ticks(spark, (4, "A", 10, 145.0))
    for table, method in ((store.windows, "append"), (store.latest, "merge")):
        with inject_crash(table, method), pytest.raises(SimulatedCrash):
            store.apply(late_ticks, "late")
    for _ in range(2):
        store.apply(late_ticks, "late")
    assert values(store.read(), "tick_count", "rsi", "ema", order="window_start") == [
        (2, 100, 106),
        (1, 0, 141),
        (1, 100, 117),
    ]
    assert list_partition_dates(tmp_path / "indicators", "late") == [
        "2024-01-01",
        "2024-01-03",
    ]


def test_late_valuations_split_and_merge_scd2_versions(spark, tmp_path):
    history = ValuationHistory(spark, str(tmp_path))

    def apply_load(load_id, *valuations):
        rows = [
            make_event(seq, "A", days * DAY, market_cap=cap)
            for seq, days, cap in valuations
        ]
        history.apply(make_dataframe(spark, "fundamentals", rows), load_id)
        return values(history.read(), "valid_from", "valid_to", "market_cap")

    single_version = [(at(0), None, 1.0)]
    assert apply_load("first", (1, 0, 1.0), (2, 2, 1.0)) == single_version
    with inject_crash(history.versions, "upsert"), pytest.raises(SimulatedCrash):
        apply_load("split", (3, 1, 2.0))
    assert apply_load("split", (3, 1, 2.0)) == [
        (at(0), at(DAY), 1.0),
        (at(DAY), at(2 * DAY), 2.0),
        (at(2 * DAY), None, 1.0),
    ]
    assert apply_load("correction", (4, 1, 1.0)) == single_version


def test_valuation_at_unix_epoch_does_not_rewrite_unrelated_partitions(spark, tmp_path):
    history = ValuationHistory(spark, str(tmp_path))
    history.apply(
        make_dataframe(
            spark,
            "fundamentals",
            [make_event(n, "A", n * DAY, market_cap=n) for n in range(6)],
        ),
        "first",
    )
    updates = [
        make_event(7, "A", -at(0).timestamp(), market_cap=9),
        make_event(8, "A", 6 * DAY, market_cap=6),
    ]
    history.apply(make_dataframe(spark, "fundamentals", updates), "stray")
    assert list_partition_dates(tmp_path / "versions", "stray") == [
        "1970-01-01",
        "2024-01-06",
        "2024-01-07",
    ]
    assert values(history.read(), "valid_to", order="valid_from") == [
        *(at(n * DAY) for n in range(7)),
        None,
    ]


@pytest.mark.parametrize("job", [signal_state_merge, forward_signals])
def test_incremental_load_adds_appended_rows_and_rejects_altered_archive(
    spark, tmp_path, job
):
    def run_job(archive_name, *signals):
        return job(
            spark,
            write_archive(tmp_path / archive_name, signal_posts=signals),
            str(tmp_path / "output"),
        )

    first = signal(10, "A", "BUY", 600)
    second = signal(20, "A", "SELL", 601)
    third = signal(30, "B", "BUY", DAY)
    run_job("small", first)
    for _ in range(2):
        assert_same_rows(
            run_job("grown", first, second, third), job(spark, str(tmp_path / "grown"))
        )
    with pytest.raises(ArchiveChangedError):
        run_job("altered", first, signal(15, "A", "BUY", 600), second, third)


def test_replay_rejects_archive_with_appended_rows(spark, tmp_path):
    signals = [signal(1, "A", "BUY"), signal(2, "A", "BUY")]
    output_dir = str(tmp_path / "output")
    stream_signal_changes(
        spark, write_archive(tmp_path / "small", signal_posts=signals[:1]), output_dir
    )
    with pytest.raises(ArchiveChangedError):
        stream_signal_changes(
            spark, write_archive(tmp_path / "grown", signal_posts=signals), output_dir
        )


def test_expired_and_late_ticks_are_rolled_up_exactly_once(spark, tmp_path):
    def apply_load(day, *rows):
        store.apply(make_dataframe(spark, "ticks", rows), at(day * DAY).date())

    def list_partitions():
        return sorted(
            path.name.partition("=")[2]
            for path in tmp_path.glob("ticks/*/*/tier_and_date=*")
        )

    store = TickStore(spark, str(tmp_path), keep_days=2)
    initial_ticks = [tick(1, "A", 10, 4.0, volume=5), tick(2, "A", 20, 2.0, volume=-1)]
    apply_load(0, *initial_ticks)
    apply_load(2, tick(4, "A", 2 * DAY, 7.0))
    late_tick = tick(5, "A", 5, 9.0, delay=3 * DAY, volume=1)
    with inject_crash(store.table, "replace"), pytest.raises(SimulatedCrash):
        apply_load(3, late_tick)
    for _ in range(2):
        apply_load(3, late_tick)
        apply_load(0, *initial_ticks, tick(3, "A", 20, 1.0))
    assert values(store.read(), *store.read().columns) == [
        ("summary", "A", at(0), 3, 4, 9.0, 1.0, 1.0, 9.0, 4.0, 6),
        ("tick", "A", at(2 * DAY), 4, 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]
    assert list_partitions() == ["summary_2024-01-01", "tick_2024-01-03"]
    assert list(tmp_path.glob("ticks/load=2024-01-03/*/tier_and_date=tick_2024-01-03"))


def test_signal_loads_are_order_independent_and_idempotent(spark, tmp_path):
    loads = {
        "a": [signal(1, "A", "BUY"), signal(2, "B", "SELL")],
        "b": [signal(3, "A", "HOLD")],
    }
    store = SignalStateStore(spark, str(tmp_path))
    for load_id in "bab":
        store.apply(make_dataframe(spark, "signal_posts", loads[load_id]), load_id)
    stored = values(
        store.table.read(), "stock", "signal_count", "buy_count", "sell_count", "action"
    )
    assert stored == [("A", 2, 1, 0, "HOLD"), ("B", 1, 0, 1, "SELL")]


def test_cache_keeps_latest_write_regardless_of_load_order(spark, tmp_path):
    bodies = [
        {"key": "a", "value": 1},
        {"key": "b", "value": 2},
        {"key": "a", "value": 3},
        {"key": "c"},
    ]
    posts = make_dataframe(
        spark,
        POSTS_SCHEMA,
        [{"seq": n, "body": json.dumps(body)} for n, body in enumerate(bodies)],
    )
    cache = CacheTable(spark, str(tmp_path))
    cache.apply(posts.where("seq >= 2"), "newer")
    cache.apply(posts.where("seq < 2"), "older")
    assert values(cache.entries.read(), "cache_key", "cache_value") == [
        ("a", "3"),
        ("b", "2"),
    ]
    assert values(cache.quarantine.read(), "seq", "error") == [
        (3, "Invalid data: missing key or value")
    ]


def test_processor_logs_and_forwards_all_signals_and_keeps_latest(
    spark, odd_archive, tmp_path
):
    posts = read_table(spark, odd_archive, "indicator_posts")
    processor = SignalProcessor(spark, str(tmp_path))
    processor.apply(posts, "load")
    logged = values(processor.log.read(), "seq", "stock", "action")
    assert (
        values(processor.notifications.delivered(), "seq", "stock", "action") == logged
    )
    assert dict(values(processor.latest.read(), "stock", "seq")) == {
        stock: seq for seq, stock, _ in logged
    }
    assert len(logged) + processor.quarantine.read().count() == posts.count()


def test_failed_deliveries_become_dead_letters_and_are_not_retried(spark, tmp_path):
    attempts = spark.sparkContext.accumulator(0)

    def fail_on_null_price(message):
        attempts.add(1)
        if json.loads(message)["closing_price"] is None:
            raise TimeoutError("no answer")

    sink = DeliverySink(spark, str(tmp_path), SCHEMA, fail_on_null_price)
    for _ in range(2):
        sink.send(
            ticks(spark, (1, "A", 0, 1.0), (2, "A", 0, None), (3, "A", 0, 3.0)), "load"
        )
    assert values(sink.delivered(), "seq") == [1, 3]
    assert values(sink.dead_letters(), "seq", "error") == [
        (2, "TimeoutError: no answer")
    ]
    assert attempts.value == 3


def test_forward_signals_is_idempotent(spark, odd_archive, tmp_path):
    first_run = values(
        forward_signals(spark, odd_archive, str(tmp_path)), "seq", "outcome"
    )
    assert (
        values(forward_signals(spark, odd_archive, str(tmp_path)), "seq", "outcome")
        == first_run
    )


def test_http_sender_posts_json_over_one_connection_with_timeout():
    # The URL is a placeholder; no network request is made.
    sender = HttpSender("http://receiver.invalid:81/signals?to=all", timeout_seconds=3)
    with mock.patch("http.client.HTTPConnection") as connection_cls:
        responses = [
            mock.Mock(status=200),
            mock.Mock(status=503),
            TimeoutError,
            mock.Mock(status=204),
        ]
        connection_cls.return_value.getresponse.side_effect = responses
        sender("{}")
        for error in (ConnectionError, TimeoutError):
            with pytest.raises(error):
                sender("{}")
        sender('{"stock": "Ö"}')
    connection_cls.assert_called_once_with("receiver.invalid:81", timeout=3)
    connection_cls.return_value.close.assert_called_once()
    expected = (
        "POST",
        "/signals?to=all",
        '{"stock": "Ö"}'.encode(),
        {"Content-Type": "application/json"},
    )
    connection_cls.return_value.request.assert_called_with(*expected)
