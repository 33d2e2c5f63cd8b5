"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import shift
from tickloom.operators.series import RunningAggregate, Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    column_map: Mapping[str, str],
    *,
    at: str = "ts",
    max_age: timedelta | None = None,
    left_id: str | None = "seq",
    copies: bool = False,
) -> DataFrame:
    """Add columns from the ``right`` row with matching keys and the latest ``(ts, seq)`` at or before ``at``.

    ``column_map`` maps each new column to its source in ``right``. All values come from the same row, and are null
    if there is no match or the match is older than ``max_age``. Join keys and timestamps must not be null.

    Both sides are unioned into one sliced series and the right rows are forward-filled, so no candidate pairs
    are generated and the cost does not depend on ``max_age``. ``left_id`` lets left rows with the same key and
    timestamp be distributed across slices. Pass None if the left side has one row per key and window: it is then
    too sparse to matter for the slice boundaries, and is computed only once. Set ``copies`` if ``right`` may
    contain many duplicates of a row; it is then deduplicated before the shuffle.
    """
    match_fields = column_map if max_age is None else {**column_map, "_ts": "ts"}
    match = F.struct(
        *(F.col(source).alias(name) for name, source in match_fields.items())
    )
    right_rows = right.select(
        *keys,
        F.col("ts").alias("_at"),
        F.lit(False).alias("_asks"),
        F.col("seq").alias("_id"),
        match.alias("_match"),
    )
    left_rows = left.withColumns(
        {
            "_at": F.col(at),
            "_asks": F.lit(True),
            "_id": F.col(left_id) if left_id else F.lit(0),
        }
    )
    series = Series.of(
        left_rows.unionByName(
            right_rows.distinct() if copies else right_rows, allowMissingColumns=True
        ),
        keys,
        ["_at", "_asks", "_id"],
        shaped_like=(
            left_rows.unionByName(right_rows, allowMissingColumns=True)
            if left_id
            else right_rows
        ),
    )
    joined = (
        series.with_running(_match=RunningAggregate("last", "_match"))
        .to_frame()
        .where("_asks")
    )
    latest_match = F.col("_match")
    if max_age is not None:
        latest_match = F.when(
            latest_match["_ts"] >= shift("_at", -max_age), latest_match
        )
    return joined.select(
        *left.columns, *(latest_match[name].alias(name) for name in column_map)
    )
