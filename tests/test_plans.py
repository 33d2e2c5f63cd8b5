"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tickloom.operators.quality import classify_ticks
from tickloom.plans import (
    backtests,
    cache,
    context,
    history,
    indicators,
    ingestion,
    quality,
    signals,
)
from tickloom.sources.archive import read_tables


@pytest.fixture
def plan_of(spark, odd_archive, slice_size, capsys):
    def explain(job):
        slice_size(100)
        job(spark, odd_archive).explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_indicator_table_shuffles_ticks_once_then_only_partial_aggregates(plan_of):
    aggregate_exchange, tick_exchange = re.findall(
        r"Exchange .*\n.*", plan_of(indicators.indicator_table)
    )
    assert re.match(
        r"Exchange hashpartitioning\(stock_symbol#\d+, _slice#\d+", tick_exchange
    )
    assert re.search(r"HashAggregate.*partial_avg", aggregate_exchange)


def test_signals_use_single_pruned_tick_scan_and_no_python_udfs(plan_of):
    plan = plan_of(signals.trading_signals)
    (scan,) = re.findall(r"FileScan.*ticks\.parquet.*", plan)
    assert (
        "ReadSchema: struct<seq:bigint,ts:timestamp,stock_symbol:string,closing_price:double>"
        in scan
    )
    assert (
        "IsNotNull(stock_symbol)" in scan and "LessThan(closing_price,Infinity)" in scan
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.parse_topic_events,
        quality.reject_report,
        signals.signal_rule_conflicts,
    ],
)
def test_filters_do_not_duplicate_json_parsing(plan_of, job):
    assert plan_of(job).count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        context.asof_sentiment,
        context.asof_macro_context,
        backtests.signal_hit_rates,
        indicators.trailing_average,
    ],
)
def test_temporal_joins_avoid_cross_joins_and_partition_windows_by_slice(plan_of, job):
    plan = plan_of(job)
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert all("_slice" in line for line in re.findall(r"Window \[.*", plan))


def test_recursive_ema_reuses_scan_and_shuffle_across_passes(plan_of):
    def run_ema_job(spark, data_dir):
        emas = indicators.ema_recursive(spark, data_dir)
        emas.collect()
        return emas

    final_plan = plan_of(run_ema_job).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
    ), final_plan


def test_signal_runs_are_numbered_from_materialized_run_starts(plan_of):
    assert "signal_posts" not in plan_of(history.signal_runs)


def test_hot_cache_keys_counts_only_candidates_without_reparsing_json(plan_of):
    plan = plan_of(cache.approx_hot_cache_keys)
    assert "from_json" not in plan and re.search(
        r"partial_count.*\n.*Filter xxhash64\(cache_key", plan
    )


def test_duplicate_tick_detection_uses_salted_join(plan_of):
    plan = plan_of(
        lambda spark, data_dir: classify_ticks(
            *read_tables(spark, data_dir, "ticks", "listed_symbols")
        )
    )
    assert re.search(r"Join \[stock_symbol.*volume#\w+, salt#", plan)
