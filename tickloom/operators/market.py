"""Market-wide views: the dashboard, the market index and betas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.numbers import is_finite, is_positive, has_multiple_values
from tickloom.operators.asof import asof_join
from tickloom.operators.feeds import filter_with_symbol_and_time
from tickloom.operators.history import latest_signals
from tickloom.operators.series import RunningAggregate, Series


def get_latest_values(feed: DataFrame, *fields: str) -> DataFrame:
    """Return each field's latest finite value per symbol, by ``(ts, seq)``. Values may come from different rows."""
    latest_exprs = [
        F.max_by(name, F.when(is_finite(name), F.struct("ts", "seq"))).alias(name)
        for name in fields
    ]
    return filter_with_symbol_and_time(feed).groupBy("stock_symbol").agg(*latest_exprs)


def build_stock_overview(
    listed_stocks: DataFrame,
    ticks: DataFrame,
    valuations: DataFrame,
    news: DataFrame,
    signals: DataFrame,
) -> DataFrame:
    """Build one row per listed stock with its latest price, valuation, sentiment, signal and market cap rank."""
    overview = listed_stocks.select("stock_symbol").distinct()
    for latest_values in (
        get_latest_values(ticks, "closing_price"),
        get_latest_values(valuations, "market_cap", "pe_ratio"),
        get_latest_values(news, "sentiment_score"),
        latest_signals(signals).select(
            F.col("stock").alias("stock_symbol"), "action", "reason"
        ),
    ):
        overview = overview.join(latest_values, "stock_symbol", "left")
    overview = materialize(overview)
    stocks_with_cap = overview.where(F.col("market_cap").isNotNull())
    cap_ranks = (
        Series.of(
            stocks_with_cap.groupBy("market_cap").count(),
            [],
            ["market_cap"],
            shaped_like=stocks_with_cap,
        )
        .with_running(
            larger=RunningAggregate("sum", "count", reverse=True, inclusive=False)
        )
        .to_frame()
        .select("market_cap", (F.col("larger") + 1).cast("int").alias("cap_rank"))
    )
    return overview.join(cap_ranks, "market_cap", "left").select(
        *overview.columns, "cap_rank"
    )


def compute_market_index(
    returns: DataFrame, valuations: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute the index return, level and market breadth per window, weighting returns by the latest market cap."""
    market_caps = filter_with_symbol_and_time(valuations).where(
        is_positive("market_cap")
    )
    returns_with_weights = asof_join(
        returns,
        market_caps,
        ["stock_symbol"],
        {"weight": "market_cap"},
        at="window_start",
        left_id=None,
        copies=True,
    )
    bar_return = F.col("bar_return")
    index_returns = (
        returns_with_weights.where(F.col("weight").isNotNull())
        .groupBy("window_start")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(bar_return > 0).alias("advancers"),
            F.count_if(bar_return < 0).alias("decliners"),
            (F.sum(bar_return * F.col("weight")) / F.sum("weight")).alias(
                "index_return"
            ),
        )
    )
    return (
        Series.of(materialize(index_returns), [], ["window_start"])
        .with_running(total_return=RunningAggregate("sum", "index_return"))
        .to_frame()
        .select(
            *index_returns.columns,
            (base_level * F.exp("total_return")).alias("index_level")
        )
    )


def compute_market_beta(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return of each window."""
    stock_col = "bar_return"
    market_col = "market_return"
    beta = F.when(
        has_multiple_values(stock_col), F.regr_slope(stock_col, market_col)
    ).otherwise(0.0)
    # Spark's built-in corr raises on constant input in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop(stock_col, market_col),
        F.sqrt(F.var_pop(stock_col) * F.var_pop(market_col)),
    )
    return (
        # Each window partition holds one row per symbol, regardless of the tick count.
        returns.withColumn(
            market_col, F.avg(stock_col).over(Window.partitionBy("window_start"))
        )
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.when(has_multiple_values(market_col), beta).alias("beta"),
            F.when(
                has_multiple_values(market_col) & has_multiple_values(stock_col),
                correlation,
            ).alias("correlation"),
        )
        .where(F.col("return_count") >= min_returns)
    )
