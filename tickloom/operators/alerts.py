"""Alerts for price moves that exceed a threshold relative to the previous alert.

Each alert resets the anchor price that later closes are compared with, so a naive implementation needs one
sequential pass per symbol. However, for any entry anchor, a slice's first alert occurs at a record close (a new
high or low within the slice), and later alerts depend only on the slice's own rows. This allows three steps:

1. Per slice, compute the final anchor for each record close, and keep one record per run of equal final anchors.
2. Per symbol, resolve the next slice's entry anchor with one lookup in each slice's summary.
3. Emit the alerts of all slices in parallel.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import TOLERANCE
from tickloom.operators.feeds import PRICE_COLUMNS, filter_positive_price_ticks
from tickloom.operators.series import Series
from tickloom.operators.slicing import SLICE_COLUMN

_SLICE_SUMMARY_SCHEMA = f"stock_symbol string, {SLICE_COLUMN} int, records array<double>, final_anchors array<double>"
_ENTRY_ANCHOR_SCHEMA = f"stock_symbol string, {SLICE_COLUMN} int, entry_anchor double"


def detect_price_moves(ticks: DataFrame, move: float = 0.05) -> DataFrame:
    """Return ticks whose close is more than a fraction ``move`` from the symbol's last alert, or its first close."""
    series = Series.of(
        filter_positive_price_ticks(ticks).select(*PRICE_COLUMNS),
        ["stock_symbol"],
        ["ts", "seq"],
    )
    rows = series.spread().rows
    entry_anchor = F.col("closing_price")
    if series.cuts:
        entry_anchors = (
            summarize_slices(series, move)
            .repartition("stock_symbol")
            .sortWithinPartitions(*series.groups)
            .mapInArrow(
                partial(_resolve_entry_anchors, move=move), _ENTRY_ANCHOR_SCHEMA
            )
        )
        # Safe to broadcast: there are at most two entry anchors per slice boundary.
        rows = rows.join(F.broadcast(entry_anchors), series.groups, "left")
        entry_anchor = F.coalesce("entry_anchor", entry_anchor)
    first_row_anchor = F.when(F.row_number().over(series.window) == 1, entry_anchor)
    rows = rows.select(*PRICE_COLUMNS, first_row_anchor.alias("anchor_price"))
    direction = F.when(F.col("closing_price") > F.col("anchor_price"), "up").otherwise(
        "down"
    )
    return rows.mapInArrow(partial(_emit_alerts, move=move), rows.schema).withColumn(
        "direction", direction
    )


def summarize_slices(series: Series, move: float) -> DataFrame:
    """Step 1: return ``records`` and their ``final_anchors`` per slice, for symbols that span a slice boundary."""
    split_symbols = F.broadcast(
        series.cuts.to_frame(series.rows.sparkSession).select("stock_symbol")
    )
    close = F.col("closing_price")
    preceding_rows = series.window.rowsBetween(Window.unboundedPreceding, -1)
    running_min = F.min(close).over(preceding_rows)
    running_max = F.max(close).over(preceding_rows)
    # Once the closes span more than a full alert band, every possible anchor has triggered its first alert.
    within_band = (running_max - 2 * TOLERANCE) * (1 - move) <= (
        running_min + 2 * TOLERANCE
    ) * (1 + move)
    is_record = F.coalesce(
        within_band & ~close.between(running_min, running_max), F.lit(True)
    )
    return (
        series.spread()
        .rows.join(split_symbols, "stock_symbol", "left_semi")
        .select(
            *series.groups,
            close,
            running_min.isNull().alias("is_first"),
            is_record.alias("is_record"),
        )
        .mapInArrow(partial(_summarize_batches, move=move), _SLICE_SUMMARY_SCHEMA)
    )


def _alert_bounds(anchor: np.ndarray | float, move: float) -> tuple:
    return anchor * (1 - move) - TOLERANCE, anchor * (1 + move) + TOLERANCE


class _CloseSparseTable:
    """Sparse table over a batch of closes, holding the min and max of every range of power-of-two length."""

    def __init__(self, batch: pa.RecordBatch, move: float):
        self.values = batch["closing_price"].to_numpy()
        self.move = move
        self.extremes = [
            (np.append(self.values, -np.inf), np.append(self.values, np.inf))
        ]
        for level in range(len(batch).bit_length() - 1):
            (lows, highs), next_idx = self.extremes[-1], np.minimum(
                np.arange(len(batch) + 1) + 2**level, len(batch)
            )
            self.extremes.append(
                (np.minimum(lows, lows[next_idx]), np.maximum(highs, highs[next_idx]))
            )
        self.next_alerts = self.first_alerts(np.arange(len(batch)), self.values)

    def first_alerts(self, starts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's first alert index at or after its start, or the batch length if there is none."""
        low, high = _alert_bounds(anchors, self.move)
        for level, (lows, highs) in reversed(list(enumerate(self.extremes))):
            starts = starts + 2**level * (
                (lows[starts] >= low) & (highs[starts] <= high)
            )
        return starts

    def final_anchors(self, starts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the anchor in effect after the last close, for each initial anchor."""
        count = len(self.values)
        last_alerts = np.where(
            self.next_alerts < count, self.next_alerts, np.arange(count)
        )
        while not np.array_equal(last_alerts, successors := last_alerts[last_alerts]):
            last_alerts = successors
        first_alerts = self.first_alerts(starts, anchors)
        return np.where(
            first_alerts < count,
            self.values[last_alerts.take(first_alerts, mode="clip")],
            anchors,
        )


def _split_batches_by_slice(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        starts = np.flatnonzero(batch["is_first"]).tolist()
        yield from (
            batch[start:end]
            for start, end in pairwise(sorted({0, *starts, len(batch)}))
        )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], move: float
) -> Iterator[pa.RecordBatch]:
    for key, chunks in groupby(
        _split_batches_by_slice(batches),
        lambda chunk: chunk.select(["stock_symbol", SLICE_COLUMN])[:1],
    ):
        extrema = anchors = np.empty(0)
        for chunk in chunks:
            closes = _CloseSparseTable(chunk, move)
            indices = np.flatnonzero(chunk["is_record"])
            starts = np.pad(indices, (len(extrema), 0))
            extrema = np.append(extrema, closes.values[indices])
            anchors = closes.final_anchors(
                starts, np.append(anchors, closes.values[indices])
            )
        # A record close is redundant if the next one in the same direction has the same final anchor.
        keep_mask = np.ones(len(extrema), bool)
        for side_indices in map(
            np.flatnonzero, (extrema[:-1] > extrema[0], extrema[:-1] < extrema[0])
        ):
            keep_mask[side_indices[:-1]] = np.diff(anchors[side_indices]) != 0
        summary = key.append_column("records", pa.array([extrema[keep_mask]]))
        yield summary.append_column("final_anchors", pa.array([anchors[keep_mask]]))


def _resolve_entry_anchors(
    batches: Iterator[pa.RecordBatch], move: float
) -> Iterator[pa.RecordBatch]:
    """Step 2: resolve the entry anchor of each slice; null for a symbol's first slice."""
    prev_symbol = anchor = None
    for batch in batches:
        entry_anchors = []
        for symbol, extrema, final_anchors in zip(
            batch["stock_symbol"].to_pylist(), batch["records"], batch["final_anchors"]
        ):
            extrema = extrema.values.to_numpy()
            final_anchors = final_anchors.values.to_numpy()
            entry_anchors.append(anchor if symbol == prev_symbol else None)
            low, high = (
                _alert_bounds(anchor, move)
                if symbol == prev_symbol
                else (np.inf, np.inf)
            )
            prev_symbol = symbol
            anchor = next(
                iter(final_anchors[(extrema < low) | (extrema > high)]), anchor
            )
        yield batch.select(["stock_symbol", SLICE_COLUMN]).append_column(
            "entry_anchor", pa.array(entry_anchors, pa.float64())
        )


def _emit_alerts(
    batches: Iterator[pa.RecordBatch], move: float
) -> Iterator[pa.RecordBatch]:
    """Step 3: yield the rows that trigger alerts. In the input, only a slice's first row has an ``anchor_price``."""
    anchor = None
    for batch in filter(len, batches):
        closes = _CloseSparseTable(batch, move)
        starts = np.union1d(0, np.flatnonzero(batch["anchor_price"].is_valid()))
        entry_anchors = batch["anchor_price"].take(starts).fill_null(anchor).to_numpy()
        alert_indices, anchors = [], []
        for idx, end, anchor in zip(
            closes.first_alerts(starts, entry_anchors),
            [*starts[1:], len(batch)],
            entry_anchors,
        ):
            while idx < end:
                alert_indices.append(idx)
                anchors.append(anchor)
                anchor = closes.values[idx]
                idx = closes.next_alerts[idx]
        if alert_indices:
            yield batch.drop_columns("anchor_price").take(alert_indices).append_column(
                "anchor_price", pa.array(anchors)
            )
