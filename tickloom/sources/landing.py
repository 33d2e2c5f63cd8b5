"""Landing zones: folders that receive incoming feed files for batch and streaming jobs to read."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickloom.sources.folders import FILE_OPTIONS, find, escape_glob, make_folder, move

# Sentinel later than any real arrival: 9000-01-01 in epoch microseconds.
END_OF_INPUT = 221_845_392_000_000_000


def is_heartbeat() -> Column:
    """Return whether a row is a heartbeat. Data rows have a ``seq``, and malformed lines have no ``received_at``."""
    return F.col("seq").isNull() & F.col("received_at").isNotNull()


def read_event_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read requests from text files with one raw JSON event per line. Pass ``spark.read`` or ``spark.readStream``.

    These events have no ingestion metadata, so ``received_at`` is the file's modification time, ``sender`` is its
    parent folder name, and ``seq`` is read from the event. If ``seq`` is missing or the line duplicates an earlier one
    in the file, it falls back to a hash of the file path plus the line number, which is deterministic and preserves
    arrival order within a file. Each file is read whole to number its lines, so keep files to tens of megabytes.
    """
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    sorted_lines = F.sort_array(
        F.transform(
            lines, lambda line, i: F.struct(line.alias("body"), i.alias("place"))
        )
    )
    with_previous = F.arrays_zip(
        "lines.body",
        "lines.place",
        F.array_prepend("lines.body", None).alias("previous"),
    )
    event_seq = F.when(
        ~F.col("body").eqNullSafe(F.col("previous")),
        F.get_json_object("body", "$.seq").try_cast("bigint"),
    )
    return (
        reader.text(escape_glob(path), wholetext=True, recursiveFileLookup=True)
        .select(
            "_metadata.file_path",
            "_metadata.file_modification_time",
            sorted_lines.alias("lines"),
        )
        .select(
            "file_path",
            "file_modification_time",
            F.inline(with_previous).alias("body", "place", "previous"),
        )
        .where(F.col("body").isNotNull())
        .select(
            F.coalesce(
                event_seq, F.shiftright(F.xxhash64("file_path"), 1) + F.col("place")
            ).alias("seq"),
            F.col("file_modification_time").alias("received_at"),
            F.split_part("file_path", F.lit("/"), F.lit(-2)).alias("sender"),
            "body",
        )
    )


class LandingZone:
    """A folder of Parquet or JSON Lines files with a declared schema, read recursively."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        # No timestamp format is set, so producers can use any ISO 8601 form. Timestamps without a time zone are UTC.
        self._options = {"recursiveFileLookup": "true", "timeZone": "UTC"}
        make_folder(spark, path)

    def read(self) -> DataFrame:
        """Read all landed data as a batch DataFrame."""
        return self.spark.read.load(
            escape_glob(self.path), self.file_format, self.schema, **self._options
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the folder as a stream. Set ``files_per_batch`` only if each file is a self-contained batch."""
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        reader = self.spark.readStream.options(**self._options, **rate_limit_options)
        return reader.load(escape_glob(self.path), self.file_format, self.schema)

    def put(self, df: DataFrame, name: str | None = None) -> None:
        """Write a batch to the landing zone unless one with this name already exists.

        Rows are written to a hidden folder that is then renamed, so a stream sees all of them or none.
        """
        self._write_once(df, f"drop-{name or uuid.uuid4().hex}")

    def stage(self, df: DataFrame) -> list[int]:
        """Write rows to a hidden staging folder, partitioned by ``instalment``, unless already staged.

        Return the instalment numbers that have not been released yet.
        """
        self._write_once(df, "_staged", "instalment")
        return [
            int(folder.rpartition("=")[2])
            for folder in find(self.spark, self.path, "_staged/instalment=*")
        ]

    def release(self, instalment: int) -> None:
        """Publish a staged instalment to the landing zone, if it exists."""
        for folder in find(self.spark, self.path, f"_staged/instalment={instalment}"):
            move(self.spark, folder, f"{self.path}/instalment-{instalment}")

    def heartbeat(self, *epoch_micros: int) -> DataFrame:
        """Build one heartbeat row per timestamp, indicating that the feed has sent everything received before it.

        Jobs that wait for windows to close advance time only from their input rows, so an idle feed needs
        heartbeats. A heartbeat at ``END_OF_INPUT`` permanently closes all windows.
        """
        timestamps = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(epoch_micros))).alias("micros")
        )
        values = dict.fromkeys(["received_at", "ts"], F.timestamp_micros("micros"))
        columns = [
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema
        ]
        return timestamps.select(*columns)

    def _write_once(self, df: DataFrame, name: str, *partition_columns: str) -> None:
        if find(self.spark, self.path, escape_glob(name)):
            return
        temp_path = f"{self.path}/_writing-{uuid.uuid4().hex}"
        writer = df.select(*self.schema.names, *partition_columns).write.options(
            **FILE_OPTIONS[self.file_format]
        )
        writer.save(temp_path, self.file_format, partitionBy=list(partition_columns))
        move(self.spark, temp_path, f"{self.path}/{name}")
