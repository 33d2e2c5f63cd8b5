"""Split archived tables into incremental loads, so reruns on a growing archive neither lose nor duplicate rows.

Tables skip loads that are already committed under the same name. Each load's cumulative row count and high-water mark
(max ``seq``) are therefore recorded in the output folder before it is yielded. Rows that arrive later become an
additional load; any other change is rejected.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, utc_date
from tickloom.operators.frames import union_all
from tickloom.sources.folders import read_json_file, write_json_file

# Load name used when a job ingests a full table at once.
WHOLE_ARCHIVE = "archive"

Loads = Iterator[tuple[DataFrame, str]]


class ArchiveChangedError(RuntimeError):
    """Raised when an output folder's source data has changed in a way that cannot be loaded incrementally."""


def _count_and_max_seq() -> list[Column]:
    return [F.count("*"), F.max("seq")]


def split_into_loads(
    df: DataFrame,
    output_dir: str,
    load_name: str = WHOLE_ARCHIVE,
    stats: Sequence[int] = (),
) -> Loads:
    """Yield ``(DataFrame, load name)`` pairs: a single load, or several if some rows were loaded previously.

    If the row count and max ``seq`` are already known, pass them as ``stats`` to avoid a scan.
    """
    spark = df.sparkSession
    path = f"{output_dir}/_loads/{load_name}"
    seq = F.col("seq")
    stats = list(stats or df.agg(*_count_and_max_seq()).first())
    saved_stats = read_json_file(spark, path) or []
    if stats[0] and stats not in saved_stats:
        if (
            saved_stats
            and list(
                df.where(seq <= saved_stats[-1][1]).agg(*_count_and_max_seq()).first()
            )
            != saved_stats[-1]
        ):
            raise ArchiveChangedError(
                f"the rows of {load_name} that {output_dir} has loaded have changed; use a new output folder"
            )
        saved_stats.append(stats)
        write_json_file(spark, path, saved_stats)
    for index, (row_count, max_seq) in enumerate(saved_stats):
        if row_count <= stats[0]:
            yield df.where(seq <= max_seq), (
                f"{load_name}.{index}" if index else load_name
            )
            df = df.where(seq > max_seq)


def filter_by_received_date(df: DataFrame, day: date) -> DataFrame:
    """Return the rows received on the given UTC date."""
    start = datetime.combine(day, time(), UTC)
    received_at = F.col("received_at")
    return df.where((received_at >= F.lit(start)) & (received_at < F.lit(start + DAY)))


def split_into_daily_loads(df: DataFrame, output_dir: str) -> Loads:
    """Yield the loads for each UTC date of ``received_at``, oldest first. Load names start with the ISO date."""
    for day, *stats in sorted(
        df.groupBy(utc_date("received_at")).agg(*_count_and_max_seq()).collect()
    ):
        yield from split_into_loads(
            filter_by_received_date(df, day), output_dir, day.isoformat(), stats
        )


def require_unchanged(output_dir: str, *tables: DataFrame) -> int:
    """Check that a non-incremental job's input tables are unchanged since its first run, and return the row count."""
    spark = tables[0].sparkSession
    path = f"{output_dir}/_loads/{WHOLE_ARCHIVE}"
    stats = list(
        union_all([table.select("seq") for table in tables])
        .agg(*_count_and_max_seq())
        .first()
    )
    saved_stats = read_json_file(spark, path)
    if not saved_stats:
        write_json_file(spark, path, [stats])
    elif saved_stats != [stats]:
        raise ArchiveChangedError(
            f"{output_dir} was made from other rows; use a new output folder"
        )
    return stats[0]
