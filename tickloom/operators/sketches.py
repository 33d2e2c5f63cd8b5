"""Bounded-size sketches for approximate distinct counts and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.times import DAY, HOUR, window_start
from tickloom.operators.documents import field, with_parsed_json
from tickloom.operators.feeds import filter_usable_ticks

COVERAGE_SUMMARY_SCHEMA = (
    "hour_start timestamp, tick_count bigint, symbols binary, levels binary"
)
# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_coverage(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and HyperLogLog sketches of symbols and their price levels per UTC hour."""
    return (
        filter_usable_ticks(ticks)
        .groupBy(window_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            # Hash the symbol first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("stock_symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(
                F.xxhash64("stock_symbol", "closing_price"), _SKETCH_BITS
            ).alias("levels"),
        )
    )


def build_coverage_report(summaries: DataFrame) -> DataFrame:
    """Roll up tick counts and approximate distinct counts of symbols and price levels by hour, by day and overall."""
    grain = (
        F.when(F.grouping("day") == 1, "all")
        .when(F.grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    return (
        summaries.withColumns(
            {"day": window_start("hour_start", DAY), "hour": F.col("hour_start")}
        )
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            F.coalesce("hour", window_start(F.min("hour_start"), DAY)).alias(
                "period_start"
            ),
            F.sum("tick_count").alias("tick_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("levels")).alias("level_estimate"),
        )
        .drop("day", "hour")
    )


def find_hot_cache_keys(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the string keys that account for at least ``min_share`` of all writes, with their write counts.

    Keys are parsed once. Per-task frequent-items sketches are merged to find candidate keys, and only those are
    counted exactly. The sketch error is below a quarter of ``min_share``, so there are no false negatives.
    """
    keys = materialize(
        with_parsed_json(posts, "body", {"key": "string"})
        .select(field("key").alias("cache_key"))
        .dropna()
    )
    max_candidates = math.ceil(2 / min_share)
    sketch = F.expr(
        f"approx_top_k(xxhash64(cache_key), {max_candidates}, {8 * max_candidates}).item"
    )
    candidate_hashes, total_writes = keys.agg(sketch, F.count("*")).first()
    return (
        keys.where(
            F.expr(
                f"xxhash64(cache_key) in ({', '.join(map(str, candidate_hashes or ['null']))})"
            )
        )
        .groupBy("cache_key")
        .agg(F.count("*").alias("write_estimate"))
        .where(F.col("write_estimate") / total_writes >= min_share)
    )
