"""Order flow imbalance and price levels from the order feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_positive, positive_part
from tickloom.functions.times import FIVE_MINUTES, utc_date
from tickloom.operators.bars import bar_key
from tickloom.operators.feeds import filter_with_symbol_and_time
from tickloom.schemas import WINDOW_KEY

SIDES = ("buy", "sell")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated orders with a symbol, a timestamp, a known side and a positive price and quantity."""
    is_valid = (
        F.col("order_type").isin(*SIDES)
        & is_positive("price")
        & (F.col("quantity") > 0)
    )
    return (
        filter_with_symbol_and_time(orders)
        .where(is_valid)
        .drop("received_at")
        .distinct()
    )


def _sum_of_side(side: str, value: Column) -> Column:
    return F.sum(F.when(F.col("order_type") == side, value).otherwise(0))


def side_quantity_aggregates() -> list[Column]:
    """Return the ``buy_quantity`` and ``sell_quantity`` aggregates, which sum each side's positive quantities."""
    return [
        _sum_of_side(side, positive_part("quantity")).alias(f"{side}_quantity")
        for side in SIDES
    ]


def compute_order_flow_imbalance(
    orders: DataFrame, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute the order flow imbalance per symbol and window.

    Also returns each side's quantity and quantity-weighted mean price, and the day's cumulative net quantity.
    """
    quantity = F.col("quantity")
    avg_price_exprs = [
        F.try_divide(
            _sum_of_side(side, quantity * F.col("price")), _sum_of_side(side, quantity)
        ).alias(f"{side}_price")
        for side in SIDES
    ]
    buy_quantity = F.col("buy_quantity")
    sell_quantity = F.col("sell_quantity")
    intraday_window = Window.partitionBy(
        "stock_symbol", utc_date("window_start")
    ).orderBy("window_start")
    return (
        clean_orders(orders)
        .groupBy(*bar_key(window))
        .agg(*side_quantity_aggregates(), *avg_price_exprs)
        .withColumn(
            "imbalance", (buy_quantity - sell_quantity) / (buy_quantity + sell_quantity)
        )
        .withColumn(
            "day_net_quantity",
            F.sum(buy_quantity - sell_quantity).over(intraday_window),
        )
    )


def compute_order_price_levels(
    orders: DataFrame, depth: int = 5, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return the ``depth`` highest bids and lowest asks quoted per symbol and window, with their quantities."""
    price_priority = F.when(F.col("order_type") == "buy", -F.col("price")).otherwise(
        F.col("price")
    )
    book_window = Window.partitionBy(*WINDOW_KEY, "order_type").orderBy("best_first")
    return (
        clean_orders(orders)
        .groupBy(*bar_key(window), "order_type", "price")
        .agg(F.count("*").alias("order_count"), F.sum("quantity").alias("quantity"))
        .withColumn("best_first", price_priority)
        .withColumn("level_number", F.row_number().over(book_window))
        .where(F.col("level_number") <= depth)
        .withColumn("cumulative_quantity", F.sum("quantity").over(book_window))
        .select(
            *WINDOW_KEY,
            "order_type",
            "level_number",
            "price",
            "order_count",
            "quantity",
            "cumulative_quantity",
        )
    )
