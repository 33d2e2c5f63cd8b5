"""Exponential smoothing over a series, for which Spark has no window function.

The recurrence ``y = decay * previous y + x`` is linear. A slice's final state is therefore
``decay ** row count * initial state + the slice's weighted sum``, and all slices can be smoothed in parallel.
Rows are processed in NumPy one Arrow batch at a time, so no task holds all of a key's rows in memory.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import smoothing_factor
from tickloom.operators.series import Series
from tickloom.operators.slicing import SLICE_COLUMN

# The number of decay steps since the previous row. Infinite at the start of a series, which resets the sum.
_DISTANCE_COLUMN = "_distance"

DecayedSums = Mapping[str, tuple[Column, float]]


def ema_gap(change: Column, period: int) -> tuple[Column, float]:
    """Return the ``(x, decay)`` pair whose decayed sum is ``EMA - value``, given the value's row-to-row change.

    Smoothing this difference rather than the value keeps the EMA of a constant series exactly constant.
    """
    decay = 1 - smoothing_factor(period)
    return -decay * F.coalesce(change, F.lit(0.0)), decay


def with_decayed_sums(
    series: Series, sums: DecayedSums, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` and, for each ``name: (x, decay)``, ``y = decay * previous y + x`` seeded with 0.

    Spark cannot prune columns that pass through Python, so keep only the required ones.
    """
    decays = {name: decay for name, (_, decay) in sums.items()}
    df = series.spread().rows.withColumns(
        {name: value for name, (value, _) in sums.items()}
    )
    df = df.withColumn("_step", F.row_number().over(series.window))
    is_first_row = F.col("_step") == 1
    if series.cuts:
        seeded_columns = {
            name: F.col(name)
            + F.coalesce(F.when(is_first_row, decay * F.col("_seed")[name]), F.lit(0.0))
            for name, decay in decays.items()
        }
        initial_sums = _compute_initial_sums(series, df, decays)
        df = (
            df.join(F.broadcast(initial_sums), series.groups, "left")
            .withColumns(seeded_columns)
            .drop("_seed")
        )
    df = df.withColumn(_DISTANCE_COLUMN, F.when(is_first_row, math.inf).otherwise(1.0))
    return _scan(
        df.sortWithinPartitions(*series.groups, *series.order), decays, keep_columns
    )


def _compute_initial_sums(
    series: Series, df: DataFrame, decays: Mapping[str, float]
) -> DataFrame:
    """Compute the initial sums for each slice after a key's first: at most one row per boundary."""
    slice_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = (
        df.withColumn("_age", F.count("*").over(slice_window) - F.col("_step"))
        .groupBy(*series.groups)
        .agg(
            F.count("*").alias(_DISTANCE_COLUMN),
            *(
                F.sum(F.col(name) * F.pow(F.lit(decay), "_age")).alias(name)
                for name, decay in decays.items()
            ),
        )
    )
    key_window = Window.partitionBy(*series.keys).orderBy(SLICE_COLUMN)
    decay_steps = F.when(F.row_number().over(key_window) == 1, math.inf).otherwise(
        F.col(_DISTANCE_COLUMN)
    )
    partial_sums = slice_totals.withColumns(
        {_DISTANCE_COLUMN: decay_steps, "_next": F.lead(SLICE_COLUMN).over(key_window)}
    )
    partial_sums = partial_sums.where(F.col("_next").isNotNull()).sortWithinPartitions(
        *series.groups
    )
    return _scan(partial_sums, decays, [*series.keys, "_next"]).select(
        *series.keys,
        F.col("_next").alias(SLICE_COLUMN),
        F.struct(*decays).alias("_seed"),
    )


def _scan(
    df: DataFrame, decays: Mapping[str, float], keep_columns: Sequence[str]
) -> DataFrame:
    """Replace each column in ``decays`` with its decayed sum. Each series must be sorted within a single partition."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sums = dict.fromkeys(decays, 0.0)
        for batch in batches:
            decay_steps = batch[_DISTANCE_COLUMN].to_numpy()
            for name, decay in decays.items():
                sums = _solve_recurrence(
                    decay**decay_steps, batch[name].to_numpy(), last_sums[name]
                )
                last_sums[name] = sums[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(sums)
                )
            yield batch.drop_columns(_DISTANCE_COLUMN)

    return df.select(*keep_columns, *decays, _DISTANCE_COLUMN).mapInArrow(
        scan_partition, df.select(*keep_columns, *decays).schema.toNullable()
    )


def _solve_recurrence(
    factors: np.ndarray, terms: np.ndarray, initial_value: float
) -> np.ndarray:
    """Solve ``y[i] = factors[i] * y[i - 1] + terms[i]`` with a prefix scan that doubles its stride on each pass."""
    factors = np.append(0.0, factors)
    sums = np.append(initial_value, terms)
    stride = 1
    while factors.any():
        sums[stride:] += (
            np.where(factors[stride:] > 0, sums[:-stride], 0.0) * factors[stride:]
        )
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return sums[1:]
