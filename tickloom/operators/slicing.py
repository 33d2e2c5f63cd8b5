"""Range-partition a table into slices of roughly equal size.

The boundaries are explicit: unlike a ``repartitionByRange`` partition, a row's slice is a deterministic function
of its values, stable across jobs and retries. The boundaries are computed from a small sample. They affect how
balanced the slices are, but never the results.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tickloom.execution import cached

SLICE_COLUMN = "_slice"
# Limits the data collected to compute boundaries and the state broadcast to propagate values across them.
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 24
SLICES_PER_CORE = 16


@dataclass(frozen=True)
class Cuts:
    """The inclusive upper bounds of all slices but the last, in ascending order. The sort columns must not be null."""

    columns: StructType
    positions: Sequence[tuple] = ()
    estimated_rows: float = 0

    @classmethod
    def into_parts(
        cls,
        rows: DataFrame,
        sort_columns: Sequence[str],
        row_count: int,
        num_slices: int,
    ) -> "Cuts":
        """Compute boundaries for a target number of slices."""
        empty_boundaries = cls(rows.select(*sort_columns).schema)
        num_slices = min(num_slices, MAX_SLICES)
        if num_slices <= 1 or not row_count:
            return empty_boundaries
        sample = empty_boundaries._positions(rows).sample(
            min(1.0, SAMPLES_PER_SLICE * num_slices / row_count), seed=0
        )
        return cls(
            empty_boundaries.columns,
            _compute_split_points(sample, num_slices),
            row_count,
        )

    @classmethod
    def by_size(
        cls, rows: DataFrame, sort_columns: Sequence[str], slice_size: int
    ) -> "Cuts":
        """Compute boundaries in one scan for slices of up to ``slice_size`` rows, or for ``MAX_SLICES`` larger ones."""
        empty_boundaries = cls(rows.select(*sort_columns).schema)
        fraction = min(1.0, SAMPLES_PER_SLICE / slice_size)
        with cached(
            empty_boundaries._positions(rows).sample(fraction, seed=0), fill=False
        ) as sample:
            sample_size = sample.count()
            num_slices = sample_size // min(SAMPLES_PER_SLICE, slice_size)
            if num_slices <= 1:
                return empty_boundaries
            # A few large slices would hash unevenly across tasks, so use many small ones whenever a table is split.
            num_slices = min(
                max(
                    num_slices,
                    SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
                ),
                MAX_SLICES,
            )
            subsample = sample.sample(
                min(1.0, SAMPLES_PER_SLICE * num_slices / sample_size), seed=1
            )
            return cls(
                empty_boundaries.columns,
                _compute_split_points(subsample, num_slices),
                sample_size / fraction,
            )

    def __len__(self) -> int:
        return len(self.positions)

    def number(self, rows: DataFrame) -> DataFrame:
        """Assign each row a zero-based slice ID by binary search over the boundaries."""
        sort_key = F.col("_position")
        index = F.col(SLICE_COLUMN)
        rows = rows.withColumns({"_position": self._position(), SLICE_COLUMN: F.lit(0)})
        # One projection per level of the search tree supports codegen, unlike a loop over an array.
        for level in reversed(range(len(self).bit_length())):
            nodes = self._literal(self.positions[2**level - 1 :: 2 ** (level + 1)])
            rows = rows.withColumn(
                SLICE_COLUMN,
                2 * index + F.when(sort_key > F.get(nodes, index), 1).otherwise(0),
            )
        return rows.drop("_position")

    def ends_slice(self) -> Column:
        """Return whether a row is the upper boundary of its slice. Requires the slice ID column."""
        return self._position() == F.get(self._literal(self.positions), SLICE_COLUMN)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per boundary, with the ID of the slice that it ends."""
        boundaries = spark.range(1, numPartitions=1).select(
            F.posexplode(self._literal(self.positions)).alias(SLICE_COLUMN, "cut")
        )
        timestamp_columns = {
            field.name: F.timestamp_micros(field.name)
            for field in self.columns
            if _is_timestamp(field)
        }
        return boundaries.select("cut.*", SLICE_COLUMN).withColumns(timestamp_columns)

    def _position(self) -> Column:
        return F.struct(
            *(
                F.unix_micros(f.name).alias(f.name) if _is_timestamp(f) else f.name
                for f in self.columns
            )
        )

    def _literal(self, boundaries: Sequence[tuple]) -> Column:
        """Encode boundaries as an array of structs. Spark constant-folds the JSON parsing."""
        fields = (
            f"`{f.name}` {'bigint' if _is_timestamp(f) else f.dataType.simpleString()}"
            for f in self.columns
        )
        boundaries_json = json.dumps(
            [dict(zip(self.columns.names, boundary)) for boundary in boundaries]
        )
        return F.from_json(
            F.lit(boundaries_json), f"array<struct<{', '.join(fields)}>>"
        )

    def _positions(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._position().alias("position"))


def _compute_split_points(sample: DataFrame, num_slices: int) -> list[tuple]:
    """Return the distinct sort keys that split a bounded sample evenly. Only these are collected to the driver."""
    row_number = F.row_number().over(Window.orderBy("position"))
    sample_size = F.count("*").over(Window.partitionBy())
    slice_before, slice_after = (
        F.floor((row_number + offset).cast("long") * num_slices / (sample_size + 1))
        for offset in (-1, 0)
    )
    boundaries = (
        sample.withColumn("is_cut", slice_after > slice_before)
        .where("is_cut")
        .select("position")
        .collect()
    )
    return sorted({tuple(sort_key) for (sort_key,) in boundaries})


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)
