"""Formulas for technical indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERIOD = 14


def smoothing_factor(period: int) -> float:
    """Return the weight of the latest value in an exponential moving average."""
    if period < 1:
        raise ValueError(f"an EMA period must be at least 1, not {period}")
    return 2 / (period + 1)


def one_step_ema(
    close: Column, previous_close: Column, period: int = DEFAULT_PERIOD
) -> Column:
    """Compute one EMA step from the previous close (not the previous EMA), or return ``close`` if there is none."""
    return F.coalesce(
        previous_close + smoothing_factor(period) * (close - previous_close), close
    )


def relative_strength_index(gain: Column, loss: Column) -> Column:
    """Return gains as a percentage of total movement. The RSI is 100 with no losses, even for a flat price."""
    return F.when(loss > 0, 100 * (gain / (gain + loss))).otherwise(100.0)


def log_return(start_price: Column, end_price: Column) -> Column:
    """Compute the logarithmic return between two positive prices."""
    return F.log(end_price / start_price)
