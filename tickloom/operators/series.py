"""Per-key lags and running aggregates that stay parallel under key skew.

``Window.partitionBy(symbol)`` sorts all of a symbol's ticks in one task. This module instead range-partitions rows
by ``(keys, order)`` into slices of roughly equal size, and partitions windows by key *and* slice. A hot symbol,
a burst of ticks or a tick duplicated a billion times simply spans many slices. Each slice needs only one row of
state per boundary from the preceding slices, so results are exact regardless of where the boundaries fall.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.execution import materialize
from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.operators.slicing import SLICE_COLUMN, Cuts

ROWS_PER_SLICE_CONF = "spark.tickloom.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000
# Target task size, as a multiple of the configured rows per slice. If slices exceed it, each task sorts about one.
SLICES_PER_TASK = 8


def _get_slice_size(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE))
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows up to the current row, ignoring nulls.

    ``reverse`` aggregates from the key's last row back to the current row. ``inclusive=False`` excludes the
    current row. A sum over no values is 0.
    """

    kind: Literal["sum", "max", "last"]
    value: ColumnOrName
    reverse: bool = False
    inclusive: bool = True

    def over(
        self,
        name: str,
        partition_keys: Sequence[str],
        order: Sequence[str],
        inclusive: bool,
    ) -> Column:
        """Return the running aggregate of a column within each window partition."""
        window_spec = Window.partitionBy(*partition_keys).orderBy(
            *map(F.desc if self.reverse else F.asc, order)
        )
        frame = window_spec.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        if self.kind == "last":
            return F.last(name, ignorenulls=True).over(frame)
        if self.kind == "max":
            return F.max(name).over(frame)
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    def total(self, name: str, order: Sequence[str]) -> Column:
        """Return the final value of the running aggregate for a group."""
        if self.kind == "last":
            agg_func = F.min_by if self.reverse else F.max_by
            return agg_func(name, F.when(F.col(name).isNotNull(), F.struct(*order)))
        return F.max(name) if self.kind == "max" else F.sum(name)

    def resume(self, carry_in: Column, partial: Column) -> Column:
        """Merge a slice's partial aggregate with the carry-in value from preceding slices."""
        if self.kind == "last":
            return F.coalesce(partial, carry_in)
        return (
            F.greatest(carry_in, partial)
            if self.kind == "max"
            else F.coalesce(carry_in + partial, partial)
        )


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key and range-partitioned into slices. Create one with ``Series.of``."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Cuts
    is_spread: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lag: Mapping[str, str] | None = None,
        shaped_like: DataFrame | None = None,
    ) -> "Series":
        """Range-partition a DataFrame into slices. The key and order columns must not be null.

        ``lag`` maps new column names to the source columns to lag by one row. It requires ``order`` to be
        unique within each key.

        Computing the boundaries eagerly scans the key and order columns. If ``df`` is expensive to compute,
        materialize it first, or pass a cheaper DataFrame with a similar distribution as ``shaped_like``.
        """
        if lag and shaped_like is not None:
            raise ValueError("a lag needs cuts that are rows of the series itself")
        reference_df = df if shaped_like is None else shaped_like
        sort_columns = [*keys, *order]
        boundaries = Cuts.by_size(reference_df, sort_columns, _get_slice_size(df))
        if not keys and not boundaries:
            # Without keys, slices are the only source of parallelism, so split even a small table.
            boundaries = Cuts.into_parts(
                reference_df, sort_columns, reference_df.count(), 2
            )
        return cls(
            boundaries.number(df), tuple(keys), tuple(order), boundaries
        )._with_lags(lag or {})

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Create a single-slice series, for data with a limited number of rows per key, such as bars."""
        return cls(
            df.withColumn(SLICE_COLUMN, F.lit(0)),
            tuple(keys),
            tuple(order),
            Cuts(StructType()),
        )

    @property
    def groups(self) -> list[str]:
        """The partitioning columns: the keys and the slice ID."""
        return [*self.keys, SLICE_COLUMN]

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by key and slice."""
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def where(self, condition: Column) -> "Series":
        """Filter rows by a condition, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def spread(self) -> "Series":
        """Repartition by key and slice if the data needs more partitions than ``spark.sql.shuffle.partitions``."""
        num_partitions = min(
            len(self.cuts) + 1,
            int(
                self.cuts.estimated_rows
                / (SLICES_PER_TASK * _get_slice_size(self.rows))
            ),
        )
        if self.is_spread or num_partitions <= int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return self
        return replace(
            self,
            rows=self.rows.repartition(num_partitions, *self.groups),
            is_spread=True,
        )

    def stored(self) -> "Series":
        """Materialize a multi-slice series, since each later ``with_running`` would otherwise compute it twice."""
        return (
            replace(self, rows=materialize(self.rows), is_spread=False)
            if self.cuts
            else self
        )

    def with_ordinal(self, name: str) -> "Series":
        """Add an ordinal that is monotonically increasing within each key, but not consecutive.

        ``max_by`` over a single number runs as a hash aggregate, whereas over ``(ts, seq)`` it needs an extra sort.
        """
        ordinal = F.shiftleft(
            F.col(SLICE_COLUMN).cast("bigint"), 32
        ) + F.row_number().over(self.window)
        repartitioned = self.spread()
        return replace(repartitioned, rows=repartitioned.rows.withColumn(name, ordinal))

    def with_running(self, **aggregates: RunningAggregate) -> "Series":
        """Add running aggregates as columns."""
        named_aggs = aggregates.items()
        values = {name: to_column(agg.value) for name, agg in named_aggs}
        repartitioned = self.spread()
        df = repartitioned.rows.withColumns(values).withColumns(
            {
                name: agg.over(name, self.groups, self.order, agg.inclusive)
                for name, agg in named_aggs
            }
        )
        if self.cuts:
            df = (
                df.join(
                    F.broadcast(
                        self._carried(self.rows.withColumns(values), aggregates)
                    ),
                    self.groups,
                    "left",
                )
                .withColumns(
                    {
                        name: agg.resume(F.col("_carried")[name], F.col(name))
                        for name, agg in named_aggs
                    }
                )
                .select(*df.columns)
            )
        return replace(repartitioned, rows=df)

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame without the slice ID column."""
        return self.rows.drop(SLICE_COLUMN)

    def _with_lags(self, sources: Mapping[str, str]) -> "Series":
        lags = {
            name: F.lag(source).over(self.window) for name, source in sources.items()
        }
        if not (lags and self.cuts):
            return replace(self, rows=self.rows.withColumns(lags))
        # A boundary row is the last in its slice. Replicate it into the next slice to supply the first row's lag.
        slice_offsets = F.when(self.cuts.ends_slice(), F.lit([0, 1])).otherwise(
            F.lit([0])
        )
        df = self.rows.withColumn("_visiting", F.explode(slice_offsets)).withColumn(
            SLICE_COLUMN, F.col(SLICE_COLUMN) + F.col("_visiting")
        )
        repartitioned = replace(self, rows=df).spread()
        return replace(
            repartitioned,
            rows=repartitioned.rows.withColumns(lags)
            .where(F.col("_visiting") == 0)
            .drop("_visiting"),
        )

    def _carried(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute carry-in values for keys that span a slice boundary: at most two rows per boundary, one per side."""
        named_aggs = aggregates.items()
        slice_totals = (
            df.where(reduce(or_, (F.col(name).isNotNull() for name in aggregates)))
            .groupBy(*self.groups)
            .agg(*(agg.total(name, self.order).alias(name) for name, agg in named_aggs))
        )
        adjacent_slices = (
            self.cuts.to_frame(df.sparkSession)
            .select(
                *self.keys,
                F.explode(F.array(SLICE_COLUMN, F.col(SLICE_COLUMN) + 1)).alias(
                    SLICE_COLUMN
                ),
            )
            .distinct()
        )
        carry_in_columns = [
            agg.over(name, self.keys, [SLICE_COLUMN], False).alias(name)
            for name, agg in named_aggs
        ]
        return adjacent_slices.join(slice_totals, self.groups, "left").select(
            *self.groups, F.struct(*carry_in_columns).alias("_carried")
        )
