"""Streaming jobs that compute technical indicators from live ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.indicators import DEFAULT_PERIOD
from tickloom.functions.times import ALLOWED_DELAY, FIVE_MINUTES, shift
from tickloom.operators.bars import bar_key
from tickloom.operators.events import extract_price_records
from tickloom.operators.feeds import get_latest_rows, filter_usable_ticks
from tickloom.operators.indicators import compute_tick_emas
from tickloom.plans.indicators import IndicatorStore
from tickloom.schemas import INDICATORS, WINDOW_KEY
from tickloom.sources.archive import read_table
from tickloom.sources.delivery import DeliverySink, Sender
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.tables import AppendTable, WindowTable
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import replay
from tickloom.streaming.settling import EventTimeBufferedJob


class LiveIndicators(StreamJob):
    """Reads the event topic and delivers the moving average, RSI and EMA of each new or updated window.

    Allowed lateness is unbounded: a late tick updates its own window and the symbol's next one, and both are
    redelivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        sender: Sender | None = None,
        window: timedelta = FIVE_MINUTES,
        period: int = DEFAULT_PERIOD,
    ):
        super().__init__(spark, output)
        self.indicators = IndicatorStore(spark, output, window, period)
        self.outlet = DeliverySink(spark, f"{output}/deliveries", INDICATORS, sender)

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_price_records(stream)

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        self.indicators.apply(batch_df, load_name, self.outlet)

    def result(self) -> DataFrame:
        return self.outlet.last_delivered(WINDOW_KEY)


class LiveMovingAverage(StreamJob):
    """Maintains the average closing price per window, updating it for every tick regardless of lateness.

    With unbounded lateness, Spark could never evict a window from its state store. Each window's count and sum are
    kept in the output table instead, and a batch reads and writes only the affected windows.
    """

    def __init__(
        self, spark: SparkSession, output: str, window: timedelta = FIVE_MINUTES
    ):
        super().__init__(spark, output)
        self.window = window
        schema = "stock_symbol string, window_start timestamp, tick_count bigint, close_sum double"
        self.table = WindowTable(spark, f"{output}/averages", schema, WINDOW_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        measures = F.lit(1).alias("tick_count"), F.col("closing_price").alias(
            "close_sum"
        )
        return filter_usable_ticks(stream).select(*bar_key(self.window), *measures)

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        def sum_by_window(df: DataFrame) -> DataFrame:
            return df.groupBy(*WINDOW_KEY).agg(
                *(F.sum(name).alias(name) for name in ("tick_count", "close_sum"))
            )

        self.table.accumulate(sum_by_window(batch_df), load_name, sum_by_window)

    def result(self) -> DataFrame:
        window_end = shift("window_start", self.window).alias("window_end")
        moving_average = (F.col("close_sum") / F.col("tick_count")).alias(
            "moving_average"
        )
        return self.table.read().select(
            *WINDOW_KEY, window_end, "tick_count", moving_average
        )


class LiveEma(EventTimeBufferedJob):
    """Appends the standard recursive EMA of each on-time tick in event-time order, once no earlier tick can arrive."""

    feeds = ("ticks",)
    held_schema = "seq bigint, stock_symbol string, ts timestamp, closing_price double"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        period: int = DEFAULT_PERIOD,
        delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, output, delay)
        self.period = period
        self.emas = AppendTable(
            spark,
            f"{output}/emas",
            "seq bigint, stock_symbol string, ts timestamp, ema double",
        )

    def admit(self, batch_df: DataFrame) -> DataFrame:
        return filter_usable_ticks(batch_df)

    def release(
        self, ticks: DataFrame, since: Column, until: Column, load_name: str
    ) -> None:
        ts = F.col("ts")
        self.emas.append(
            compute_tick_emas(
                ticks.where(ts < until), self.period, recursive=True
            ).where(ts >= since),
            load_name,
        )
        # An EMA is seeded with its first close, so keeping the last tick with its EMA as the close resumes the series.
        ema_ticks = self.emas.read(load_name).withColumnRenamed("ema", "closing_price")
        seed_ticks = get_latest_rows(ticks.where(ts < since).unionByName(ema_ticks))
        self.held.replace(seed_ticks.unionByName(ticks.where(ts >= until)), load_name)

    def result(self) -> DataFrame:
        return self.emas.read()


def stream_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic through the indicator job and return the latest delivered version of each window."""
    job = LiveIndicators(spark, output or create_temp_folder(spark))
    return replay(job, read_table(spark, data_dir, "topic_messages"))


def stream_moving_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ticks through the moving average job and return the 5-minute average closing prices."""
    return replay(
        LiveMovingAverage(spark, output or create_temp_folder(spark)),
        read_table(spark, data_dir, "ticks"),
    )


def stream_ema_recursive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ticks in arrival order and return the standard recursive EMA of each on-time tick."""
    return replay(
        LiveEma(spark, output or create_temp_folder(spark)),
        read_table(spark, data_dir, "ticks"),
    )
