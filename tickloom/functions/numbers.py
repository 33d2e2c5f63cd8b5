"""Numeric predicates that safely handle null, NaN and infinite values.

Spark sorts NaN above every number, so a plain ``x > 70`` is true for NaN.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column

# Computed values within this tolerance are treated as equal, so summation order never changes a decision.
TOLERANCE = 1e-8


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Uses a range comparison to allow Parquet predicate pushdown."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (to_column(value) > 0) & (to_column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(to_column(value), F.lit(0))


def exceeds(
    left: Column | float, right: Column | float, tolerance: float = TOLERANCE
) -> Column:
    """Check whether ``left`` exceeds ``right`` by more than the tolerance. Never true for null or NaN."""
    return F.nanvl(left - right, F.lit(0.0)) > tolerance


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def approximate_percentiles(
    value: ColumnOrName, percents: Sequence[int], accuracy: int = 4000
) -> list[Column]:
    """Return aggregates ``p01``, ``p50``, etc. from a single sketch, with a rank error of about ``1 / accuracy``."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], accuracy
    )
    return [
        estimates[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]
