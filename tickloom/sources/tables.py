"""Output tables with exactly-once writes, backed by plain Parquet or JSON folders.

A load is a uniquely named unit of input: a day or a micro-batch. Each write attempt is a regular Spark write to a new
folder under ``load=<name>``, and is committed only once Spark writes its ``_SUCCESS`` marker. Interrupted loads are
therefore invisible to readers, and repeated loads are skipped. A small manifest records the last attempt and the
active folders, so a load never has to list earlier loads. Each table supports a single writer at a time and any
number of readers.
"""

import re
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached
from tickloom.functions.times import utc_date
from tickloom.schemas import column_names
from tickloom.sources.folders import (
    FILE_OPTIONS,
    find,
    escape_glob,
    read_json_file,
    remove,
    write_json_file,
)

# Number of equally sized layers in a date partition that are compacted into one layer of the next tier.
FAN_IN = 8

_LOAD_NAME = re.compile(r"[\w.-]+", re.ASCII)
# Above this many windows, scans use a range predicate instead of an IN list.
_MAX_LISTED_WINDOWS = 100

Aggregate = Callable[[DataFrame], DataFrame]


class Partitioning(NamedTuple):
    """A partition column whose value is derived at write time."""

    name: str
    type: str
    value: Column


def partition_by_date(ts: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column, as ``event_date``."""
    return Partitioning("event_date", "date", utc_date(ts))


def date_partition_filter(ts: Column) -> Column:
    """Return a predicate that prunes date partitions earlier than the one containing ``ts``."""
    return F.col("event_date") >= utc_date(ts)


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Partition by a hash of a key column, as ``bucket``."""
    return Partitioning("bucket", "int", F.pmod(F.hash(key), F.lit(num_buckets)))


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.file_format = file_format
        self.columns = column_names(schema)
        self._schema = (
            f"{schema}, {partitioning.name} {partitioning.type}"
            if partitioning
            else schema
        )
        self._options = FILE_OPTIONS[file_format]

    def has(self, load_name: str) -> bool:
        """Return whether the load has been committed."""
        if not _LOAD_NAME.fullmatch(load_name):
            raise ValueError(
                f"a load's name may hold letters, digits, '_', '.' and '-', unlike {load_name!r}"
            )
        return bool(self._commits(load_name))

    def partitions(self, load_name: str) -> list[str]:
        """Return the partition values written by a load, using only the folder names."""
        return [
            partition
            for commit in self._commits(load_name)
            for partition in self._partition_folders(commit)
        ]

    def _commits(self, load_name: str = "*") -> list[str]:
        markers = find(self.spark, self.path, f"load={load_name}/commit=*/_SUCCESS")
        return ["/".join(marker.split("/")[-3:-1]) for marker in markers]

    def _partition_folders(self, commit: str) -> dict[str, str]:
        if not self.partitioning:
            return {"": commit}
        prefix = f"{commit}/{self.partitioning.name}="
        values = [
            path.rpartition("=")[2]
            for path in find(self.spark, self.path, f"{prefix}*")
        ]
        return {value: prefix + value for value in values}

    def _note(self) -> dict:
        return read_json_file(self.spark, f"{self.path}/_last_attempt") or {"number": 0}

    def _write(self, rows: DataFrame, load_name: str, **metadata: object) -> str:
        attempt = self._note()["number"] + 1
        commit = f"load={load_name}/commit={attempt:010d}_{uuid.uuid4().hex[:8]}"
        write_json_file(
            self.spark,
            f"{self.path}/_last_attempt",
            {"number": attempt, "commit": commit, **metadata},
        )
        partition_cols = [self.partitioning.name] if self.partitioning else []
        writer = rows.select(*self.columns, *partition_cols).write.options(
            **self._options
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/{commit}", self.file_format, partitionBy=partition_cols
        )
        return commit

    def _partitioned(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Add the partition column. If ``gathered``, rebalance by it; otherwise any task may write to any partition."""
        if not self.partitioning:
            return rows
        name, _, value = self.partitioning
        rows = rows.withColumn(name, value)
        return rows.hint("rebalance", name) if gathered else rows

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self._schema}, load string, commit string"
        if not folders:
            return self.spark.sql(
                f"select inline(cast(array() as array<struct<{schema}>>)) limit 0"
            )
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path, **self._options
        )

    def _newest(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct(*self.columns), "commit").alias("row"))
            .select("row.*")
        )


class AppendTable(_Table):
    """An append-only table, such as a log, history or quarantine table."""

    def append(self, rows: DataFrame, load_name: str, gathered: bool = False) -> None:
        """Append rows unless the load is already committed. Set ``gathered`` to rebalance rows not in date order."""
        if not self.has(load_name):
            self._write(self._partitioned(rows, gathered), load_name)

    def read(self, load_name: str = "*") -> DataFrame:
        """Read the whole table or a single load, including the partition column if there is one."""
        return self._scan(self._commits(load_name)).drop("load", "commit")

    def read_latest(self, keys: Sequence[str], condition: Column) -> DataFrame:
        """Return the most recently committed row that matches ``condition`` for each key."""
        return self._newest(self._scan(self._commits()).where(condition), keys)


class _LayeredTable(_Table):
    """A table in which loads supersede earlier folders. Each partition is a list of ``[folder, load count]`` layers.

    The writer deletes a superseded folder after ``grace_loads`` more loads, giving readers time to finish. It only
    deletes folders it wrote itself; use ``obsolete_folders`` to list those left by earlier runs.
    """

    def __init__(self, *args: object, grace_loads: int = 10, **kwargs: object):
        super().__init__(*args, **kwargs)
        self._grace_loads = grace_loads
        self._own: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def stored_partitions(self) -> list[str]:
        """Return the partition values that currently contain rows."""
        return sorted(self._layers())

    def obsolete_folders(self) -> list[str]:
        """Return superseded folders whose data files can be deleted once no reader is using them.

        Keep the ``_SUCCESS`` markers, which are used to detect repeated loads.
        """
        committed_folders = {
            folder
            for commit in self._commits()
            for folder in self._partition_folders(commit).values()
        }
        obsolete = sorted(
            f"{self.path}/{folder}"
            for folder in committed_folders - set(self._folders())
        )
        return [folder for folder in obsolete if find(self.spark, folder, "part-*")]

    def _layers(self) -> dict[str, list]:
        """Return each partition's layers, oldest first, applying the last write attempt only if it committed."""
        manifest = self._note()
        layers = manifest.get("layers", {})
        if manifest["number"] and find(
            self.spark, self.path, f"{manifest['commit']}/_SUCCESS"
        ):
            new_folders = self._partition_folders(manifest["commit"])
            for partition in new_folders.keys() | manifest["staying"].keys():
                previous_layers = layers.get(partition, [])
                num_retained = manifest["staying"].get(partition)
                layers[partition] = self._stacked(
                    previous_layers, new_folders.get(partition), num_retained
                )
        return {partition: stack for partition, stack in layers.items() if stack}

    def _stacked(self, layers: list, folder: str | None, staying: int | None) -> list:
        """Retain the first ``staying`` layers (all if None) and replace the rest with ``folder``, if given."""
        retained = layers[:staying]
        return (
            [
                *retained,
                [
                    folder,
                    sum(num_loads for _, num_loads in layers[len(retained) :]) or 1,
                ],
            ]
            if folder
            else retained
        )

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        stacks = (
            stack
            for partition, stack in self._layers().items()
            if partitions is None or partition in partitions
        )
        return [folder for stack in stacks for folder, _ in stack]

    def _change(
        self, rows: DataFrame, load_name: str, staying: Mapping[str, int]
    ) -> None:
        commit = self._write(rows, load_name, layers=self._layers(), staying=staying)
        self._own.update(self._partition_folders(commit).values())
        self._superseded.append(self._own - set(self._folders()))
        self._own -= self._superseded[-1]
        for folder in (
            self._superseded.popleft()
            if len(self._superseded) > self._grace_loads
            else ()
        ):
            for path in find(
                self.spark,
                self.path,
                folder if self.partitioning else f"{folder}/part-*",
            ):
                remove(self.spark, path)


class MergeTable(_LayeredTable):
    """A copy-on-write table: each load overwrites the affected partitions, or the whole table if unpartitioned."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partition values."""
        return self._scan(self._folders(partitions)).select(*self.columns)

    def replace(
        self, rows: DataFrame, load_name: str, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions found in ``rows`` or listed in ``partitions``. Skips committed loads."""
        if not self.has(load_name):
            self._change(
                self._partitioned(rows, gathered=True),
                load_name,
                dict.fromkeys(partitions, 0),
            )

    def merge(
        self,
        rows: DataFrame,
        load_name: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write ``merge_fn(existing, rows)``, reading and rewriting only the partitions present in ``rows``."""
        if self.has(load_name):
            return
        with ExitStack() as cache_stack:
            affected_partitions = self.stored_partitions()
            if affected_partitions and self.partitioning:
                cache_stack.enter_context(cached(rows, fill=False))
                partitions = rows.select(
                    self.partitioning.value.cast("string")
                ).distinct()
                affected_partitions = [value for (value,) in partitions.collect()]
            self.replace(
                merge_fn(self.read(affected_partitions), rows),
                load_name,
                affected_partitions,
            )

    def upsert(
        self,
        rows: DataFrame,
        load_name: str,
        keys: Sequence[str],
        is_deleted: Column | None = None,
    ) -> None:
        """Upsert rows by key. Rows matching ``is_deleted`` are tombstones: they delete without being inserted."""
        inserts_df = (rows if is_deleted is None else rows.where(~is_deleted)).select(
            *self.columns
        )
        self.merge(
            rows,
            load_name,
            lambda old, new: old.join(new, list(keys), "left_anti").unionByName(
                inserts_df
            ),
        )

    def accumulate(self, rows: DataFrame, load_name: str, agg_fn: Aggregate) -> None:
        """Merge rows into the table using an aggregation with the same input and output columns."""
        self.merge(
            rows.select(*self.columns),
            load_name,
            lambda old, new: agg_fn(old.unionByName(new)),
        )

    def _stacked(self, layers: list, folder: str | None, staying: int | None) -> list:
        return super()._stacked([], folder, 0)


class WindowTable(_LayeredTable):
    """A merge-on-read table of time windows (``window_start``), where a load's cost scales with the affected windows.

    A load only appends a layer to its date partitions. With ``keys``, a row supersedes rows with the same keys in
    earlier layers. Size-tiered compaction keeps both the layers per date and the rewrites per row low.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        # Also store the window start as an integer, so scans can skip row groups regardless of timestamp encoding.
        super().__init__(
            spark,
            path,
            f"{schema}, start_micros bigint",
            partition_by_date("window_start"),
        )
        self.keys = list(keys)

    def append(self, rows: DataFrame, load_name: str) -> None:
        """Append rows as a new layer unless the load is already committed."""
        if not self.has(load_name):
            self._compact()
            self._change(
                self._partitioned(
                    rows.withColumn("start_micros", F.unix_micros("window_start"))
                ),
                load_name,
                {},
            )

    def accumulate(self, rows: DataFrame, load_name: str, agg_fn: Aggregate) -> None:
        """Merge rows with existing rows by key, using an aggregation with the same input and output columns."""
        if self.has(load_name) or not self._layers():
            self.append(agg_fn(rows), load_name)
            return
        with cached(rows, fill=False):
            existing_df = self.read_windows(rows).join(rows, self.keys, "left_semi")
            self.append(agg_fn(existing_df.unionByName(rows)), load_name)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given dates."""
        return self._visible(self._scan(self._folders(dates))).drop("start_micros")

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows added by a recent load. Older loads may have been deleted after compaction."""
        return (
            self._scan(self._commits(load_name))
            .select(*self.columns)
            .drop("start_micros")
        )

    def read_windows(self, windows_df: DataFrame) -> DataFrame:
        """Read the current rows for the windows in ``windows_df``. The result may include other windows.

        Distinct window starts are collected to the driver; their number is bounded by the time range covered.
        """
        starts = [
            start
            for (start,) in windows_df.select(F.unix_micros("window_start"))
            .distinct()
            .collect()
        ]
        dates = {
            str(date(1970, 1, 1) + timedelta(microseconds=start)) for start in starts
        }
        start = F.col("start_micros")
        predicate = (
            start.isin(starts)
            if len(starts) <= _MAX_LISTED_WINDOWS
            else start.between(min(starts), max(starts))
        )
        return self._visible(self._scan(self._folders(dates)).where(predicate)).drop(
            "start_micros"
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return self._newest(df, self.keys) if self.keys else df.select(*self.columns)

    def _compact(self) -> None:
        retained_counts, folders_to_compact = {}, []
        for partition, layers in self._layers().items():
            start_index, tier_size = len(layers) - 1, layers[-1][1]
            while [
                num_loads for _, num_loads in layers[:start_index][1 - FAN_IN :]
            ] == [tier_size] * (FAN_IN - 1):
                start_index, tier_size = start_index - FAN_IN + 1, tier_size * FAN_IN
            if layers[start_index + 1 :]:
                retained_counts[partition] = start_index
                folders_to_compact += [folder for folder, _ in layers[start_index:]]
        if folders_to_compact:
            rows = self._partitioned(
                self._visible(self._scan(folders_to_compact)), gathered=True
            )
            load_name = f"layers-{self._note()['number']}"
            self._change(
                rows.sortWithinPartitions(self.partitioning.name, "start_micros"),
                load_name,
                retained_counts,
            )
