"""Tests comparing blocked correlation, connected components and sigma clipping with brute-force results."""

import itertools
import random
import statistics
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import at, make_dataframe, tick, values
from tickloom.functions.times import MINUTE
from tickloom.operators import correlation
from tickloom.operators.components import connected_components
from tickloom.operators.outliers import clip_bad_prints

RETURNS_SCHEMA = "stock_symbol string, window_start timestamp, bar_return double"


def generate_sector_returns():
    """Generate returns with gaps for three sectors, plus duplicate, constant, near-constant and too-short series."""
    rng = np.random.default_rng(5)
    sectors = rng.normal(size=(3, 70))
    series = {
        f"S{n:02d}": sectors[n % 3] + rng.normal(0, 0.4 + n / 30, 70) for n in range(24)
    }
    for returns in series.values():
        returns[rng.random(70) < 0.3] = np.nan
    series |= {"COPY": series["S00"], "FLAT": np.zeros(70), "STEADY": np.full(70, 0.1)}
    series["DRIFT"] = 1 + sectors[0] * 1e-6
    series["SHORT"] = np.where(np.arange(70) < 29, sectors[0], np.nan)
    return series


def make_returns_df(spark, series):
    rows = [
        {
            "stock_symbol": symbol,
            "window_start": at(300 * n),
            "bar_return": None if np.isnan(bar_return) else bar_return,
        }
        for symbol, returns in series.items()
        for n, bar_return in enumerate(returns)
    ]
    return make_dataframe(spark, RETURNS_SCHEMA, rows)


def compute_pairwise_correlations(series):
    for (a, x), (b, y) in itertools.permutations(series.items(), 2):
        overlap = ~np.isnan(x + y)
        if overlap.sum() >= 30 and np.ptp(x[overlap]) > 0 and np.ptp(y[overlap]) > 0:
            yield a, b, int(overlap.sum()), np.corrcoef(x[overlap], y[overlap])[0, 1]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize(("block_size", "minutes"), [(6, 80), (512, 10), (512, 10_000)])
def test_top_peers_match_brute_force(spark, block_size, minutes):
    series = generate_sector_returns()
    ranked_pairs = sorted(
        compute_pairwise_correlations(series),
        key=lambda pair: (pair[0], -round(pair[3], 9), pair[1]),
    )
    expected = [
        (a, rank, b, overlap_count, pytest.approx(corr, abs=1e-9))
        for _, pairs in itertools.groupby(ranked_pairs, lambda pair: pair[0])
        for rank, (a, b, overlap_count, corr) in zip(range(1, 6), pairs)
    ]
    peers = correlation.find_correlated_peers(
        make_returns_df(spark, series), block_size=block_size, period=minutes * MINUTE
    )
    assert values(peers, *peers.columns) == expected


def test_row_width_and_replication_factor_do_not_grow_with_history(spark):
    def measure_replication(weeks):
        window_count = weeks * 2016
        bars = spark.range(20 * window_count).selectExpr(
            "string(id % 20) stock_symbol",
            "timestamp_seconds(id div 20 * 300) window_start",
            "rand(0) bar_return",
        )
        replicated_df = correlation.replicate_to_tiles(
            correlation.build_return_series(bars), block_size=5
        )
        return replicated_df.selectExpr(
            f"sum(size(returns)) / {20 * window_count}", "max(size(returns))"
        ).first()[:]

    assert measure_replication(2) == measure_replication(20) == (4, 4032)


def test_peers_match_pandas_when_blocks_span_multiple_strips(spark):
    rng = np.random.default_rng(6)
    returns = np.where(rng.random((60, 450)) < 0.25, np.nan, rng.normal(size=(60, 450)))
    returns_pdf = pd.DataFrame(returns, columns=[f"S{n:03d}" for n in range(450)])
    # These symbols start late, so the symbol set differs between periods of the same tile.
    returns_pdf.iloc[:16, ::7] = np.nan
    expected = [
        (
            symbol,
            rank,
            peer,
            (returns_pdf[symbol] + returns_pdf[peer]).count(),
            pytest.approx(corr, abs=1e-9),
        )
        for symbol, correlations in returns_pdf.corr(min_periods=30).items()
        for rank, (peer, corr) in enumerate(
            correlations.drop(symbol).dropna().nlargest(5).items(), 1
        )
    ]
    peers = correlation.find_correlated_peers(
        make_returns_df(spark, returns_pdf).dropna(), period=80 * MINUTE
    )
    assert values(peers, *peers.columns) == expected


def test_full_tile_peak_memory_is_bounded_relative_to_moments_size():
    def measure_peak_memory(func):
        tracemalloc.start()
        try:
            return func(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    block_size = correlation.SYMBOLS_PER_BLOCK
    windows = np.arange(1000)
    returns = list(np.random.default_rng(7).normal(size=(block_size, len(windows))))
    block = pa.table(
        {
            "stock_symbol": [f"S{n:03d}" for n in range(block_size)],
            "windows": [windows] * block_size,
        }
    )
    block = block.append_column("returns", pa.array(returns))
    moments, compute_peak_bytes = measure_peak_memory(
        lambda: correlation._Moments.of(block, block)
    )
    merged, merge_peak_bytes = measure_peak_memory(lambda: moments.merge(moments))
    assert (merged.values[0] == 2 * len(windows)).all()
    assert max(compute_peak_bytes, merge_peak_bytes) < 2.5 * moments.values.nbytes


def test_comovement_groups_include_edges_across_blocks(spark):
    series = generate_sector_returns()
    roots = find_component_roots(
        series,
        [
            (a, b)
            for a, b, _, corr in compute_pairwise_correlations(series)
            if corr > 0.6
        ],
    )
    groups = correlation.find_comovement_groups(
        make_returns_df(spark, series), block_size=6, period=80 * MINUTE
    )
    expected = [
        (symbol, root, list(roots.values()).count(root))
        for symbol, root in sorted(roots.items())
    ]
    assert values(groups, *groups.columns) == expected


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    components = connected_components(
        make_dataframe(
            spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
        )
    )
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert values(components, "node", "root") == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("levels_per_task", [4, 1000])
def test_sigma_clipping_removes_smaller_outliers_each_iteration(spark, levels_per_task):
    closes_by_symbol = {
        "LADDER": [100 + n % 3 for n in range(60)] + [1e12, 1e7, 1e7, -1e4, 130],
        "PEGGED": [0.1] * 50 + [1.0],
        "FEW": [1.0] * 16 + [1000.0],
    }
    expected = []
    for symbol, closes in closes_by_symbol.items():
        for iteration in itertools.count(1):
            mean, stddev = statistics.fmean(closes), statistics.pstdev(closes)
            outliers = [
                close for close in closes if abs(close - mean) > 4 * stddev + 1e-6
            ]
            if not outliers:
                break
            expected += [(symbol, close, iteration) for close in outliers]
            closes = [close for close in closes if close not in outliers]
    prices = [
        (symbol, close)
        for symbol, closes in closes_by_symbol.items()
        for close in closes
    ]
    ticks = make_dataframe(
        spark,
        "ticks",
        [tick(n, symbol, n, close) for n, (symbol, close) in enumerate(prices)],
    )
    removed_df = clip_bad_prints(ticks, levels_per_task=levels_per_task)
    assert values(removed_df, "stock_symbol", "closing_price", "removed_in") == sorted(
        expected
    )
    assert max(iteration for *_, iteration in expected) == 4
