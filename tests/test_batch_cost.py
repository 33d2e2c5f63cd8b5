"""Test that reads, writes and file listings per micro-batch do not grow with the number of earlier batches."""

from itertools import product
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_dataframe, signal, tick, values
from tickloom.operators.history import latest_signals, sliding_stats
from tickloom.operators.indicators import moving_average, window_indicators
from tickloom.sources import folders, tables
from tickloom.sources.tables import WindowTable
from tickloom.streaming.indicators import LiveIndicators, LiveMovingAverage
from tickloom.streaming.notification import SnapshotPublisher
from tickloom.streaming.statistics import SlidingSignalStats

BATCHES, WINDOWS, SYMBOLS = 9, 16, "ABCDE"
# Maps each streaming job to its batch equivalent.
JOBS = {
    LiveIndicators: window_indicators,
    LiveMovingAverage: moving_average,
    SlidingSignalStats: sliding_stats,
    SnapshotPublisher: latest_signals,
}


def get_next_stage_id(spark):
    """Run a trivial stage and return its ID, which is higher than that of any earlier stage."""
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .first()
    )


def count_rows_read(spark, first_stage_id):
    """Count the rows read from files since ``first_stage_id``, using Spark's listener metrics."""
    stage_ids, scala_context = (
        range(first_stage_id, get_next_stage_id(spark)),
        spark.sparkContext._jsc.sc(),
    )
    scala_context.listenerBus().waitUntilEmpty()
    # The listener evicts skipped stages quickly.
    stage_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def rows_in(file):
    return (
        pq.read_metadata(file).num_rows
        if file.suffix == ".parquet"
        else len(file.read_text().splitlines())
    )


def make_batch_rows(spark, job_class, batch_ids):
    keys = product(
        [
            300 * (WINDOWS * batch_id + window)
            for batch_id in batch_ids
            for window in range(WINDOWS)
        ],
        SYMBOLS,
    )
    if job_class in (LiveIndicators, LiveMovingAverage):
        return make_dataframe(
            spark,
            "ticks",
            [
                tick(time + ord(symbol), symbol, time, time % 7 + 1)
                for time, symbol in keys
            ],
        )
    return make_dataframe(
        spark,
        "signal_posts",
        [signal(time + ord(symbol), symbol, "BUY", time) for time, symbol in keys],
    )


@pytest.mark.parametrize("kind", JOBS)
def test_micro_batch_io_does_not_grow_with_history(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    costs = []
    seen_files = set()
    for batch_id in range(BATCHES):
        listed_paths, first_stage_id = [], get_next_stage_id(spark)

        def find_and_record(*args, listed_paths=listed_paths):
            listed_paths.extend(paths := folders.find(*args))
            return paths

        with mock.patch.object(tables, "find", find_and_record), mock.patch.object(
            tables, "FAN_IN", 3
        ):
            batch_df = make_batch_rows(
                spark,
                kind,
                range(batch_id + 1) if job.output_mode == "complete" else [batch_id],
            )
            job.store(
                (
                    batch_df if kind is LiveIndicators else job.transform(batch_df)
                ).coalesce(1),
                f"batch-{batch_id}",
            )
        files = set(tmp_path.rglob("part-*"))
        costs.append(
            (
                count_rows_read(spark, first_stage_id),
                sum(map(rows_in, files - seen_files)),
                len(listed_paths),
            )
        )
        seen_files = files
    for metric in zip(*costs):
        assert metric[-1] <= max(metric[:3]), str(costs)
    expected_df = JOBS[kind](make_batch_rows(spark, kind, range(BATCHES)))
    common_columns = [
        name for name in job.result().columns if name in expected_df.columns
    ]
    assert_same_rows(
        job.result().select(common_columns), expected_df.select(common_columns)
    )


def test_tiered_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = WindowTable(
        spark, str(tmp_path), "window_start timestamp, number int", ["window_start"]
    )
    file_counts = []
    with mock.patch.object(tables, "FAN_IN", 2):
        for batch_id in range(9):
            window_start = F.lit(at(300 * (batch_id % 3))).alias("window_start")
            table.append(
                spark.range(1, numPartitions=1).select(
                    window_start, F.lit(batch_id).alias("number")
                ),
                f"n{batch_id}",
            )
            file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1 + batch_id.bit_count() for batch_id in range(9)]
    assert values(table.read(), "number") == [6, 7, 8]
