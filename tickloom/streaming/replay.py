"""Replay archived tables through a streaming job for backfills and testing."""

import math

from pyspark.sql import DataFrame

from tickloom.operators.frames import union_all
from tickloom.operators.slicing import SLICE_COLUMN, Cuts
from tickloom.sources.landing import END_OF_INPUT, LandingZone
from tickloom.sources.loads import require_unchanged
from tickloom.streaming.job import StreamJob

ROWS_PER_CORE_AND_BATCH = 1_000_000
# Below this many rows per batch, a state partition's file overhead outweighs the added parallelism.
_ROWS_PER_STATE_PARTITION = 25_000


def replay(
    job: StreamJob,
    *dfs: DataFrame,
    order: str = "received_at",
    batches: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Replay DataFrames through a job in ``order`` ('received_at' or 'seq') and return its final result.

    Rows are split into batches of roughly equal size. By default there are enough batches for each to fit the
    cluster's capacity, with a minimum of two. The job stops after each batch and resumes from its checkpoint for
    the next. An interrupted replay can be resumed, but only with the same input. If ``job.waits_for_time`` is set,
    every feed ends each batch with a heartbeat so that an idle feed does not stall the watermark.
    """
    if job.waits_for_time and order != "received_at":
        raise ValueError(
            "a job that waits for time must be fed in the order of received_at"
        )
    spark = job.spark
    sort_keys_df = union_all([df.select(order) for df in dfs])
    row_count = require_unchanged(job.output, *dfs)
    num_cores = spark.sparkContext.defaultParallelism
    batches = batches or max(
        2, math.ceil(row_count / (ROWS_PER_CORE_AND_BATCH * num_cores))
    )
    boundaries = Cuts.into_parts(sort_keys_df, [order], row_count, batches)
    state_partitions = min(
        num_cores, 1 + row_count // (batches * _ROWS_PER_STATE_PARTITION)
    )
    landing_zones = [
        LandingZone(spark, f"{job.output}/replay-{i}", df.schema, file_format)
        for i, df in enumerate(dfs)
    ]
    pending_batches = set()
    for df, zone in zip(dfs, landing_zones):
        if job.waits_for_time:
            df = df.unionByName(
                zone.heartbeat(*(ts for (ts,) in boundaries.positions), END_OF_INPUT)
            )
        pending_batches.update(
            zone.stage(
                boundaries.number(df).withColumnRenamed(SLICE_COLUMN, "instalment")
            )
        )
    # Run the last batch even if none are pending, in case the replay was interrupted after all files had landed.
    for batch_index in sorted(pending_batches or {len(boundaries)}):
        for zone in landing_zones:
            zone.release(batch_index)
        job.catch_up(
            *(zone.stream() for zone in landing_zones),
            state_partitions=state_partitions,
        )
    return job.result()
