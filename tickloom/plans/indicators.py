"""Technical indicators over the tick history, and the incrementally maintained indicator table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.execution import materialize, materialized, run_concurrently
from tickloom.functions.indicators import DEFAULT_PERIOD
from tickloom.functions.times import ALLOWED_DELAY, FIVE_MINUTES, window_start
from tickloom.operators import indicators, revisions
from tickloom.operators.events import extract_price_records
from tickloom.operators.feeds import PRICE_COLUMNS, filter_usable_ticks
from tickloom.schemas import INDICATORS, WINDOW_KEY, column_names
from tickloom.sources.archive import read_table
from tickloom.sources.delivery import DeliverySink
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import split_into_daily_loads
from tickloom.sources.tables import MergeTable, WindowTable


class IndicatorStore:
    """Incremental indicator table that matches a full recomputation regardless of how late ticks arrive.

    A late tick can fall between any two others, so closing prices are persisted too. Each load reads the closes of
    the affected windows and writes only the windows that change. ``latest`` holds each symbol's most recent windows,
    so only ticks older than those trigger a scan of the date partitions for neighbouring windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = FIVE_MINUTES,
        period: int = DEFAULT_PERIOD,
    ):
        self.window = window
        self.period = period
        closes_schema = "seq bigint, stock_symbol string, ts timestamp, closing_price double, window_start timestamp"
        self.closes = WindowTable(spark, f"{output}/closes", closes_schema)
        self.windows = WindowTable(
            spark,
            f"{output}/indicators",
            revisions.REVISABLE_WINDOWS_SCHEMA,
            WINDOW_KEY,
        )
        self.latest = MergeTable(
            spark,
            f"{output}/latest",
            f"{revisions.REVISABLE_WINDOWS_SCHEMA}, dates array<date>",
        )

    def apply(
        self, ticks: DataFrame, load_id: str, sink: DeliverySink | None = None
    ) -> None:
        """Merge one load of ticks and send new and updated windows to ``sink``, if provided."""
        self.closes.append(
            filter_usable_ticks(ticks).withColumn(
                "window_start", window_start("ts", self.window)
            ),
            load_id,
        )
        if not self.closes.partitions(load_id):
            return
        if not self.windows.has(load_id):
            self._revise(load_id)
        changed_windows = self.windows.read_load(load_id)
        send_tasks = [lambda: sink.send(changed_windows, load_id)] if sink else []
        run_concurrently(
            lambda: self.latest.merge(
                changed_windows, load_id, revisions.latest_windows
            ),
            *send_tasks,
        )

    def _revise(self, load_id: str) -> None:
        def write_revised_windows(closes: DataFrame, neighbours: DataFrame) -> None:
            summaries = revisions.summarize_windows(
                closes.select(*PRICE_COLUMNS), self.window
            )
            self.windows.append(
                revisions.revise_windows(neighbours, summaries, self.period), load_id
            )

        new_closes = self.closes.read_load(load_id)
        latest_windows = self.latest.read()
        if not self.windows.stored_partitions():
            write_revised_windows(new_closes, latest_windows.drop("dates"))
            return
        with materialized(new_closes.select(*WINDOW_KEY).distinct()) as affected_keys:
            closes, earlier_windows = run_concurrently(
                lambda: self.closes.read_windows(affected_keys).join(
                    affected_keys, WINDOW_KEY, "left_semi"
                ),
                lambda: self.windows.read(
                    revisions.collect_neighbouring_dates(
                        revisions.find_late_arrival_days(affected_keys, latest_windows)
                    )
                ),
            )
            write_revised_windows(
                closes, earlier_windows.unionByName(latest_windows.drop("dates"))
            )

    def read(self) -> DataFrame:
        """Return the current indicators, with each window's ``tick_count``."""
        return self.windows.read().select(*column_names(INDICATORS), "tick_count")


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_ticks(read_table(spark, data_dir, "ticks")).select(
        *PRICE_COLUMNS
    )


def tick_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's previous close, price change, gain and loss."""
    return indicators.compute_price_changes(_load_prices(spark, data_dir))


def ema_one_step(
    spark: SparkSession, data_dir: str, period: int = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the one-step EMA used by the signal rules: a weighted average of the current and previous close."""
    return indicators.compute_tick_emas(_load_prices(spark, data_dir), period)


def ema_recursive(
    spark: SparkSession, data_dir: str, period: int = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the standard recursive EMA for each tick over its symbol's full history."""
    return indicators.compute_tick_emas(
        _load_prices(spark, data_dir), period, recursive=True
    )


def moving_average(
    spark: SparkSession, data_dir: str, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute the mean closing price per symbol and tumbling window."""
    return indicators.moving_average(_load_prices(spark, data_dir), window)


def trailing_average(
    spark: SparkSession, data_dir: str, span: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute each symbol's rolling mean closing price over the ``span`` ending at each tick."""
    return indicators.trailing_average(_load_prices(spark, data_dir), span)


def window_rsi(
    spark: SparkSession, data_dir: str, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute average gain, average loss, relative strength and RSI per symbol and window."""
    indicators_df = indicators.window_indicators(_load_prices(spark, data_dir), window)
    return indicators_df.select(*WINDOW_KEY, "avg_gain", "avg_loss", "rs", "rsi")


def indicator_table(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = FIVE_MINUTES,
    period: int = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute the indicator job's output for the full archive: moving average, RSI and EMA per symbol and window."""
    return indicators.window_indicators(
        _load_prices(spark, data_dir), window, period
    ).select(*column_names(INDICATORS))


def mixed_feed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators over the unfiltered topic, where each record without a price leaves a gap in the series."""
    records = materialize(
        extract_price_records(
            read_table(spark, data_dir, "topic_messages"), ticks_only=False
        )
    )
    return indicators.window_indicators(records).select(*column_names(INDICATORS))


def indicator_revisions(
    spark: SparkSession, data_dir: str, delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Compare the final indicators with those from on-time ticks only, to show the effect of late data."""
    return indicators.compute_indicator_revisions(
        filter_usable_ticks(read_table(spark, data_dir, "ticks")), delay
    )


def indicator_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the indicator table from daily loads, recomputing the windows affected by late ticks."""
    output = output or create_temp_folder(spark)
    store = IndicatorStore(spark, output)
    for ticks, load_date in split_into_daily_loads(
        read_table(spark, data_dir, "ticks"), output
    ):
        store.apply(ticks, load_date)
    return store.read()
