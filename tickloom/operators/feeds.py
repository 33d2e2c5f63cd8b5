"""Filters that select usable rows from the typed feeds. The archive itself is not validated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import last_by_event_time
from tickloom.functions.numbers import exceeds, is_finite, is_positive
from tickloom.operators.series import Series

PRICE_COLUMNS = ("seq", "stock_symbol", "ts", "closing_price")


def filter_with_symbol_and_time(feed: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and event time."""
    return feed.where(F.col("stock_symbol").isNotNull() & F.col("ts").isNotNull())


def filter_usable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a timestamp and a finite closing price, which suffices for sums and differences."""
    return filter_with_symbol_and_time(ticks).where(is_finite("closing_price"))


def filter_positive_price_ticks(ticks: DataFrame) -> DataFrame:
    """Keep usable ticks with a positive closing price, as required for ratios and logarithms."""
    return filter_with_symbol_and_time(ticks).where(is_positive("closing_price"))


def filter_in_range_ticks(ticks: DataFrame) -> DataFrame:
    """Keep positive-price ticks unless they close outside their low-high range, to avoid training on bad prices."""
    is_out_of_range = exceeds(F.col("closing_price"), F.col("high")) | exceeds(
        F.col("low"), F.col("closing_price")
    )
    return filter_positive_price_ticks(ticks).where(
        ~F.coalesce(is_out_of_range, F.lit(False))
    )


def filter_scored_news(news: DataFrame) -> DataFrame:
    """Keep news with a symbol, a timestamp and a finite sentiment score. Does not deduplicate."""
    return filter_with_symbol_and_time(news).where(is_finite("sentiment_score"))


def build_tick_series(ticks: DataFrame) -> Series:
    """Order each symbol's ticks by ``(ts, seq)``, adding ``previous_close`` and ``previous_ts`` with no age limit."""
    lag_columns = {"previous_close": "closing_price", "previous_ts": "ts"}
    return Series.of(ticks, ["stock_symbol"], ["ts", "seq"], lag_columns)


def get_latest_rows(feed: DataFrame) -> DataFrame:
    """Return the latest row for each symbol by ``(ts, seq)``."""
    return (
        feed.groupBy("stock_symbol")
        .agg(last_by_event_time(F.struct(*feed.columns)).alias("row"))
        .select("row.*")
    )
