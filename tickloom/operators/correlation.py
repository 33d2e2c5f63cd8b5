"""Find stocks that move together, based on the correlation of their bar returns over shared windows.

A self-join of returns on window would shuffle one row per symbol pair and window. Instead, symbols are hashed
into blocks and time is split into periods. One task computes the moments of a block pair (a tile) for one period with
a few matrix products, and the moments are then merged across periods. Each return is thus replicated once per block,
regardless of history length. Only candidate pairs are written: each symbol's top peers, or one edge per symbol.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.times import DAY, window_start
from tickloom.operators.components import connected_components
from tickloom.session import overridden

MIN_SHARED_WINDOWS = 30
# Together these bound the memory usage of a task.
SYMBOLS_PER_BLOCK = 512
PERIOD = 14 * DAY
# Blocks are processed in chunks to limit the size of intermediate arrays.
_SYMBOLS_PER_CHUNK = 128
# The moments of two full blocks take 12 MB, so they are sent to Python one row at a time.
_BATCH_BYTES = 1 << 20
# Distributes even a small market across six tasks.
_MIN_BLOCKS = 3
_PERIODS_PER_TASK = 4
_RANKING_DECIMALS = 9
# Below this fraction of the sum of squares, a variance has lost too much precision to cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4
_MOMENTS_SCHEMA = "left int, right int, period bigint, symbols array<string>, peers array<string>, moments binary"


@dataclass(frozen=True)
class _Moments:
    """Pairwise moments of sorted symbols and sorted peers over their shared windows.

    The six ``values`` per pair are the count, the two means, the two sums of squared deviations, and the co-moment.
    """

    symbols: np.ndarray
    peers: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, left: pa.Table, right: pa.Table) -> "_Moments":
        windows = np.union1d(
            *(
                pc.unique(pc.list_flatten(table["windows"])).to_numpy()
                for table in (left, right)
            )
        )
        values = np.empty((6, len(left), len(right)))
        for rows in _chunk_slices(len(left)):
            left_matrices = _build_return_matrices(left[rows], windows)
            for columns in _chunk_slices(len(right)):
                values[:, rows, columns] = _compute_pairwise_moments(
                    *left_matrices, *_build_return_matrices(right[columns], windows)
                )
        return cls(
            left["stock_symbol"].to_numpy(), right["stock_symbol"].to_numpy(), values
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "_Moments":
        """Deserialize moments from an Arrow row without copying the values buffer."""
        symbols, peers = (
            np.array(row[name].as_py(), object) for name in ("symbols", "peers")
        )
        return cls(
            symbols,
            peers,
            np.frombuffer(row["moments"].as_buffer()).reshape(
                6, len(symbols), len(peers)
            ),
        )

    def to_row(self) -> dict[str, pa.Array]:
        """Serialize to single-row Arrow columns without copying the values buffer."""
        buffers = [
            None,
            pa.py_buffer(np.array([0, self.values.nbytes], np.int32)),
            pa.py_buffer(self.values),
        ]
        symbol_columns = {
            name: pa.array([getattr(self, name)], pa.list_(pa.string()))
            for name in ("symbols", "peers")
        }
        return {
            **symbol_columns,
            "moments": pa.Array.from_buffers(pa.binary(), 1, buffers),
        }

    def merge(self, other: "_Moments") -> "_Moments":
        """Return the combined moments over the windows of both inputs."""
        symbols = np.union1d(self.symbols, other.symbols)
        peers = np.union1d(self.peers, other.peers)
        merged = np.zeros((6, len(symbols), len(peers)))
        merged[
            :,
            np.searchsorted(symbols, self.symbols)[:, None],
            np.searchsorted(peers, self.peers),
        ] = self.values
        rows = np.searchsorted(symbols, other.symbols)
        columns = np.searchsorted(peers, other.peers)
        for chunk in _chunk_slices(len(rows)):
            indices = np.s_[:, rows[chunk, None], columns]
            merged[indices] = _merge_moments(merged[indices], other.values[:, chunk])
        return _Moments(symbols, peers, merged)


def _chunk_slices(num_symbols: int) -> list[slice]:
    return [
        slice(start, start + _SYMBOLS_PER_CHUNK)
        for start in range(0, num_symbols, _SYMBOLS_PER_CHUNK)
    ]


def _compute_pairwise_moments(
    has_x: np.ndarray, x: np.ndarray, has_y: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute the six moments for each row of ``x`` paired with each row of ``y``."""
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_xy = x @ y.T
    sum_xx = (x * x) @ has_y.T
    sum_yy = has_x @ (y * y).T
    mean_x = sum_x / n.clip(1)
    mean_y = sum_y / n.clip(1)
    m2_x = sum_xx - sum_x * mean_x
    m2_y = sum_yy - sum_y * mean_y
    values = np.array([n, mean_x, mean_y, m2_x, m2_y, sum_xy - sum_x * mean_y])
    ill_conditioned = (n > 1) & (
        (m2_x < _ILL_CONDITIONED_THRESHOLD * sum_xx)
        | (m2_y < _ILL_CONDITIONED_THRESHOLD * sum_yy)
    )
    for row, peer in np.argwhere(ill_conditioned):
        pair = np.array([x[row], y[peer]])[:, has_x[row] * has_y[peer] > 0]
        # Shift by the first value so that a constant series has an exact mean and zero variance.
        means = pair[:, 0] + (pair - pair[:, :1]).mean(axis=1)
        dev_x, dev_y = pair - means[:, None]
        values[1:, row, peer] = *means, dev_x @ dev_x, dev_y @ dev_y, dev_x @ dev_y
    return values


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge moments of the same pairs using the Chan-Golub-LeVeque update, which avoids cancellation."""
    merged = first + second
    weight, (delta_x, delta_y) = second[0] / merged[0].clip(1), second[1:3] - first[1:3]
    merged[1:3] = first[1:3] + weight * np.array([delta_x, delta_y])
    merged[3:] += (
        first[0] * weight * np.array([delta_x**2, delta_y**2, delta_x * delta_y])
    )
    return merged


def _build_return_matrices(
    table: pa.Table, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a 0/1 presence mask and a zero-filled returns matrix, both indexed by symbol and sorted window."""
    symbol_windows = table["windows"].combine_chunks()
    indices = symbol_windows.value_parent_indices().to_numpy(), np.searchsorted(
        windows, symbol_windows.flatten().to_numpy()
    )
    present, returns = np.zeros((2, len(table), len(windows)))
    present[indices], returns[indices] = (
        1.0,
        table["returns"].combine_chunks().flatten().to_numpy(),
    )
    return present, returns


@dataclass(frozen=True)
class _Tile:
    """The correlations between the symbols of two blocks; NaN for pairs that cannot be compared."""

    symbols: np.ndarray
    peers: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray

    def views(self) -> list["_Tile"]:
        """Return the tile, plus its transpose if it is off-diagonal."""
        transposed = _Tile(self.peers, self.symbols, self.shared.T, self.correlation.T)
        return [self] if self.symbols is self.peers else [self, transposed]


def _correlate(moments: _Moments, on_diagonal: bool, min_shared_windows: int) -> _Tile:
    n, _, _, m2_x, m2_y, comoment = moments.values
    comparable = (n >= min_shared_windows) & (m2_x > 0) & (m2_y > 0)
    if on_diagonal:
        comparable = np.triu(comparable, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = np.where(
            comparable, comoment / np.sqrt(m2_x * m2_y), np.nan
        ).clip(-1, 1)
    if on_diagonal:
        return _Tile(
            moments.symbols,
            moments.symbols,
            n.astype(np.int64),
            np.fmax(correlation, correlation.T),
        )
    return _Tile(moments.symbols, moments.peers, n.astype(np.int64), correlation)


def build_return_series(bars: DataFrame, period: timedelta = PERIOD) -> DataFrame:
    """Materialize one row per symbol and ``period``, with arrays of its ``windows`` and ``returns``."""
    entry = F.when(
        F.col("bar_return").isNotNull(),
        F.struct(F.unix_micros("window_start").alias("at"), "bar_return"),
    )
    entries = F.sort_array(F.collect_list(entry))
    grouped = bars.groupBy(
        "stock_symbol",
        F.unix_micros(window_start("window_start", period)).alias("period"),
    )
    return materialize(
        grouped.agg(
            entries["at"].alias("windows"), entries["bar_return"].alias("returns")
        )
    )


def replicate_to_tiles(
    series: DataFrame, block_size: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Replicate each row to every block pair (``left``, ``right``) that includes its symbol's block."""
    num_symbols, num_periods = series.agg(
        F.count_distinct("stock_symbol"), F.count_distinct("period")
    ).first()
    num_blocks = max(_MIN_BLOCKS, math.ceil(num_symbols / block_size))
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return (
        series.withColumn("block", F.pmod(F.hash("stock_symbol"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(tile_keys)
        # Tiles are small but expensive to compute, so their partitions must not be coalesced by size.
        .repartition(
            num_blocks * (num_blocks + 1) // 2 * (1 + num_periods // _PERIODS_PER_TASK),
            *tile_keys,
            "period"
        )
    )


def _map_tiles(
    series: DataFrame,
    extract: Callable[[_Tile], pa.Table],
    schema: str,
    min_shared_windows: int,
    block_size: int,
) -> DataFrame:
    """Correlate every block with itself and every other block, and materialize the output of ``extract`` per tile."""

    def compute_moments(table: pa.Table) -> pa.Table:
        blocks = (
            table.filter(pc.equal(table["block"], table[side]))
            for side in ("left", "right")
        )
        moments = _Moments.of(*(block.sort_by("stock_symbol") for block in blocks))
        return pa.table(
            {name: table[name][:1] for name in ("left", "right", "period")}
            | moments.to_row()
        )

    def correlate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (left, right), period_rows in groupby(
            rows, lambda row: (row["left"].as_py(), row["right"].as_py())
        ):
            tile = _correlate(
                reduce(_Moments.merge, map(_Moments.from_row, period_rows)),
                left == right,
                min_shared_windows,
            )
            yield from extract(tile).to_batches()

    extracted = (
        replicate_to_tiles(series, block_size)
        .groupBy("left", "right", "period")
        .applyInArrow(compute_moments, _MOMENTS_SCHEMA)
        .repartition("left", "right")
        .sortWithinPartitions("left", "right", "period")
        .mapInArrow(correlate_tiles, schema)
    )
    with overridden(
        series.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)},
    ):
        return materialize(extracted)


def find_correlated_peers(
    bars: DataFrame,
    num_peers: int = 5,
    min_shared_windows: int = MIN_SHARED_WINDOWS,
    block_size: int = SYMBOLS_PER_BLOCK,
    period: timedelta = PERIOD,
) -> DataFrame:
    """Return each symbol's most correlated peers, given bars with a ``bar_return`` column.

    Two symbols are compared only if they share at least ``min_shared_windows`` windows and neither has constant
    returns over them. Peers are ranked by correlation rounded to nine decimals, with ties broken by peer symbol.
    """

    def select_top_peers(tile: _Tile) -> pa.Table:
        peer_order = np.argsort(tile.peers)
        ranking = np.argsort(
            -tile.correlation[:, peer_order].round(_RANKING_DECIMALS),
            axis=1,
            kind="stable",
        )
        selected = np.zeros(tile.correlation.shape, bool)
        np.put_along_axis(selected, peer_order[ranking[:, :num_peers]], True, axis=1)
        rows, columns = indices = np.nonzero(selected & ~np.isnan(tile.correlation))
        return pa.table(
            {
                "stock_symbol": pa.array(tile.symbols[rows], pa.string()),
                "peer_symbol": pa.array(tile.peers[columns], pa.string()),
                "shared_windows": tile.shared[indices],
                "correlation": tile.correlation[indices],
            }
        )

    candidates = _map_tiles(
        build_return_series(bars, period),
        lambda tile: pa.concat_tables(map(select_top_peers, tile.views())),
        "stock_symbol string, peer_symbol string, shared_windows bigint, correlation double",
        min_shared_windows,
        block_size,
    )
    score = F.rint(F.col("correlation") * 10**_RANKING_DECIMALS)
    rank = F.row_number().over(
        Window.partitionBy("stock_symbol").orderBy(score.desc(), "peer_symbol")
    )
    ranked = candidates.select(
        "stock_symbol",
        rank.alias("place"),
        "peer_symbol",
        "shared_windows",
        "correlation",
    )
    return ranked.where(F.col("place") <= num_peers)


def _find_spanning_edges(tile: _Tile, threshold: float) -> pa.Table:
    """Return one edge per symbol, preserving the connectivity of the tile's pairs above the threshold."""
    adjacency = tile.correlation > threshold
    unvisited = adjacency.any(axis=1)
    members, anchors = [], []
    while unvisited.any():
        start = unvisited.argmax()
        frontier = np.arange(len(unvisited)) == start
        visited_peers = np.zeros(len(tile.peers), bool)
        while frontier.any():
            unvisited &= ~frontier
            new_peers = adjacency[frontier].any(axis=0) & ~visited_peers
            visited_peers |= new_peers
            members += [*tile.symbols[frontier], *tile.peers[new_peers]]
            frontier = adjacency[:, new_peers].any(axis=1) & unvisited
        anchors += [tile.symbols[start]] * (len(members) - len(anchors))
    return pa.table(
        {
            "member": pa.array(members, pa.string()),
            "anchor": pa.array(anchors, pa.string()),
        }
    )


def find_comovement_groups(
    bars: DataFrame,
    threshold: float = 0.6,
    min_shared_windows: int = MIN_SHARED_WINDOWS,
    block_size: int = SYMBOLS_PER_BLOCK,
    period: timedelta = PERIOD,
) -> DataFrame:
    """Find connected components of symbols correlated above the threshold, each labeled by its smallest symbol."""
    series = build_return_series(bars, period)
    edges = _map_tiles(
        series,
        lambda tile: _find_spanning_edges(tile, threshold),
        "member string, anchor string",
        min_shared_windows,
        block_size,
    )
    roots = connected_components(edges)
    group_sizes = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        series.select("stock_symbol")
        .distinct()
        .join(roots.withColumnRenamed("node", "stock_symbol"), "stock_symbol", "left")
        .select(
            "stock_symbol", F.coalesce("root", "stock_symbol").alias("group_symbol")
        )
        .join(group_sizes, "group_symbol", "left")
        .select(
            "stock_symbol",
            "group_symbol",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
