"""Incrementally update stored results for late-arriving rows without reprocessing the full history."""

from collections.abc import Sequence
from datetime import timedelta
from operator import gt, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.indicators import one_step_ema, relative_strength_index
from tickloom.functions.numbers import finite_or_null, positive_part
from tickloom.functions.times import shift, utc_date, window_start
from tickloom.operators.bars import bar_window_spec, bar_key
from tickloom.operators.feeds import filter_with_symbol_and_time, build_tick_series
from tickloom.operators.frames import union_all
from tickloom.operators.indicators import price_change
from tickloom.operators.series import RunningAggregate, Series
from tickloom.schemas import INDICATORS, KIND_FIELDS, VALUATION

# Indicators plus the state needed to recompute them for a different previous close without rereading the ticks.
REVISABLE_WINDOWS_SCHEMA = (
    f"{INDICATORS}, tick_count bigint, previous_close double, first_close double, "
    "next_to_last_close double, last_close double, inner_rises double, inner_falls double"
)
READINGS_SCHEMA = (
    "seq bigint, stock_symbol string, ts timestamp, market_cap double, pe_ratio double"
)
VERSIONS_SCHEMA = "stock_symbol string, valid_from timestamp, valid_to timestamp, market_cap double, pe_ratio double"
_VALUATION_FIELDS = KIND_FIELDS[VALUATION]


def summarize_windows(ticks: DataFrame, window: timedelta) -> DataFrame:
    """Compute the indicator inputs that depend only on each window's own ticks. Requires complete windows."""
    has_previous_in_window = F.col("previous_ts") >= window_start("ts", window)
    return (
        build_tick_series(ticks)
        .with_ordinal("ordinal")
        .to_frame()
        .withColumn(
            "previous_close", F.when(has_previous_in_window, F.col("previous_close"))
        )
        .groupBy(*bar_key(window))
        .agg(
            F.count("*").alias("tick_count"),
            F.avg("closing_price").alias("moving_average"),
            F.min_by("closing_price", "ordinal").alias("first_close"),
            F.max_by("previous_close", "ordinal").alias("next_to_last_close"),
            F.max_by("closing_price", "ordinal").alias("last_close"),
            F.sum(positive_part(price_change())).alias("inner_rises"),
            F.sum(positive_part(-price_change())).alias("inner_falls"),
        )
        .withColumn("window_end", shift("window_start", window))
    )


def merge_date_arrays(date_arrays: Column) -> Column:
    """Flatten arrays of dates into a single sorted, deduplicated array."""
    return F.sort_array(F.array_distinct(F.flatten(date_arrays)))


def collect_neighbouring_dates(days: DataFrame) -> list[str]:
    """Collect the distinct ``event_date`` values and the nearest earlier and later dates in each row's ``dates``."""
    event_date = F.col("event_date")
    earlier, later = (
        F.filter("dates", lambda day: compare(day, event_date)) for compare in (lt, gt)
    )
    dates_df = days.select(
        F.explode(
            F.array_compact(
                F.array(F.array_max(earlier), event_date, F.array_min(later))
            )
        )
    )
    return [str(day) for (day,) in dates_df.distinct().collect()]


def latest_windows(latest: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert changed windows into the table of each symbol's latest two windows.

    The most recent row also holds the ``dates`` of all the symbol's windows.
    """
    symbol_window = Window.partitionBy("stock_symbol")
    recency_window = symbol_window.orderBy(F.desc("window_start"), F.desc("is_new"))
    tracking_cols = {"dates": F.array(utc_date("window_start")), "is_new": F.lit(True)}
    return (
        latest.unionByName(changed.withColumns(tracking_cols), allowMissingColumns=True)
        .withColumn(
            "superseded",
            F.lag("window_start")
            .over(recency_window)
            .eqNullSafe(F.col("window_start")),
        )
        .withColumn("dates", F.collect_set("dates").over(symbol_window))
        .where(~F.col("superseded"))
        .withColumn("place", F.row_number().over(recency_window))
        .where(F.col("place") <= 2)
        .withColumn(
            "dates", F.when(F.col("place") == 1, merge_date_arrays(F.col("dates")))
        )
    )


def find_late_arrival_days(affected_windows: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the days with an affected window before the symbol's latest window, along with the symbol's ``dates``."""
    grouped_by_day = affected_windows.groupBy(
        "stock_symbol", utc_date("window_start").alias("event_date")
    )
    return (
        grouped_by_day.agg(F.min("window_start").alias("earliest"))
        .join(latest.where(F.col("dates").isNotNull()), "stock_symbol")
        .where(F.col("earliest") < F.col("window_start"))
    )


def revise_windows(stored: DataFrame, summaries: DataFrame, period: int) -> DataFrame:
    """Compute indicators for newly summarized windows and for stored windows whose previous close they change.

    ``stored`` must include at least the windows immediately before and after each newly summarized one.
    """
    is_new = F.col("rsi").isNull()
    dedup_window = Window.partitionBy("stock_symbol").orderBy(
        "window_start", F.desc_nulls_last("rsi")
    )
    preceding_close = F.col("close_before")
    opening_change = F.col("first_close") - preceding_close
    total_gain = F.col("inner_rises") + positive_part(opening_change)
    total_loss = F.col("inner_falls") + positive_part(-opening_change)
    return (
        stored.unionByName(summaries, allowMissingColumns=True)
        .withColumn(
            "superseded",
            F.lead("window_start").over(dedup_window).eqNullSafe(F.col("window_start")),
        )
        .where(~F.col("superseded"))
        .withColumn("close_before", F.lag("last_close").over(bar_window_spec()))
        .withColumn("follows_fresh", F.lag(is_new).over(bar_window_spec()))
        .where(
            is_new
            | (
                F.col("follows_fresh")
                & ~preceding_close.eqNullSafe(F.col("previous_close"))
            )
        )
        .withColumns(
            {
                "previous_close": preceding_close,
                "rsi": relative_strength_index(total_gain, total_loss),
                "ema": one_step_ema(
                    F.col("last_close"),
                    F.coalesce("next_to_last_close", preceding_close),
                    period,
                ),
            }
        )
        .select(*stored.columns)
    )


def clean_valuation_readings(valuations: DataFrame) -> DataFrame:
    """Return valuations with a symbol and a timestamp, replacing non-finite values with null."""
    values = [finite_or_null(name).alias(name) for name in _VALUATION_FIELDS]
    return filter_with_symbol_and_time(valuations).select(
        "seq", "stock_symbol", "ts", *values
    )


def detect_version_starts(readings: DataFrame) -> DataFrame:
    """Flag whether a version ``starts`` at each timestamp with an ``is_new`` reading and at the symbol's next one.

    No other timestamps can be affected. Readings with the same timestamp are deduplicated to the last arrival.
    The input must include the readings immediately before and after each new one.
    """
    valuation = F.max_by(F.struct(*_VALUATION_FIELDS), "seq").alias("valuation")
    deduplicated = readings.groupBy("stock_symbol", "ts").agg(
        valuation, F.max("is_new").alias("is_new")
    )
    is_version_start = ~F.col("valuation").eqNullSafe(F.col("previous"))
    lag_cols = {"previous": "valuation", "follows_new": "is_new"}
    return (
        Series.of(materialize(deduplicated), ["stock_symbol"], ["ts"], lag_cols)
        .where(F.col("is_new") | F.col("follows_new"))
        .to_frame()
        .select(
            "stock_symbol",
            F.col("ts").alias("valid_from"),
            "valuation",
            is_version_start.alias("starts"),
        )
    )


def revise_versions(
    stored: DataFrame, version_starts: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Return the versions added, updated or ``withdrawn`` by the ``detect_version_starts`` output for ``dates``.

    Only stored versions in effect on those dates are shuffled. Each one's ``valid_to`` serves as a placeholder
    for its successor.
    """
    from_date = utc_date("valid_from")
    to_date = utc_date("valid_to")
    days = F.lit(list(dates)).cast("array<date>")
    overlapping = stored.where(
        F.exists(
            days,
            lambda day: (from_date <= day) & F.coalesce(day <= to_date, F.lit(True)),
        )
    )
    endpoints = [
        F.struct(
            "valid_from", F.struct("valid_to", *_VALUATION_FIELDS).alias("stored")
        ),
        F.struct(F.col("valid_to").alias("valid_from"), F.lit(None).alias("stored")),
    ]
    boundaries = materialize(
        union_all(
            [
                overlapping.select("stock_symbol", F.inline(F.array(*endpoints))),
                version_starts,
            ]
        )
        .where(F.col("valid_from").isNotNull())
        .groupBy("stock_symbol", "valid_from")
        .agg(*(F.max(name).alias(name) for name in ("stored", "valuation", "starts")))
        .fillna(True, ["starts"])
    )
    next_start = RunningAggregate(
        "last",
        F.when(F.col("starts"), F.col("valid_from")),
        reverse=True,
        inclusive=False,
    )
    was_stored = F.col("stored").isNotNull()
    unchanged = F.struct("valid_to", "valuation.*").eqNullSafe(F.col("stored"))
    return (
        Series.of(boundaries, ["stock_symbol"], ["valid_from"])
        .with_running(valid_to=next_start)
        .to_frame()
        .withColumn(
            "valuation", F.coalesce("valuation", F.col("stored").dropFields("valid_to"))
        )
        .where(
            F.when(
                F.col("starts"), F.col("valuation").isNotNull() & ~unchanged
            ).otherwise(was_stored)
        )
        .select(
            "stock_symbol",
            "valid_from",
            "valid_to",
            "valuation.*",
            (~F.col("starts")).alias("withdrawn"),
        )
    )
