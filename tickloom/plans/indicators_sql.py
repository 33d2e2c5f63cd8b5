"""DuckDB reference queries for the ``indicators`` plans."""

from tickloom.plans.common_sql import (
    CLOSES_CTE,
    HAS_SYMBOL_AND_TIME,
    TICK_WINDOW_SPEC,
    indicators_query,
    recursive_ema_query,
)
from tickloom.plans.ingestion_sql import MESSAGES_CTE

INDICATOR_COLUMNS = "window_start, window_end, stock_symbol, moving_average, rsi, ema"

TICK_PRICE_CHANGES = f"""
with {CLOSES_CTE}
select seq, stock_symbol, ts, closing_price, lag(closing_price) over ({TICK_WINDOW_SPEC}) as previous_close,
    closing_price - previous_close as price_change,
    if(price_change > 0, price_change, 0) as gain, if(price_change < 0, -price_change, 0) as loss
from closes
"""

EMA_ONE_STEP = f"""
select seq, stock_symbol, ts, coalesce(previous_close + price_change * 2 / 15, closing_price) as ema
from ({TICK_PRICE_CHANGES})
"""

EMA_RECURSIVE = f"with {CLOSES_CTE} select seq, stock_symbol, ts, ema from ({recursive_ema_query('closes')})"

MOVING_AVERAGE = f"""
with {CLOSES_CTE}
select stock_symbol, window_start, window_end, tick_count, moving_average from ({indicators_query("closes")})
"""

TRAILING_AVERAGE = f"""
with {CLOSES_CTE}
select seq, stock_symbol, ts, count(*) over span as tick_count, avg(closing_price) over span as trailing_average
from closes
window span as (partition by stock_symbol order by epoch_us(ts) range between 299999999 preceding and current row)
"""

WINDOW_RSI = f"""
with {CLOSES_CTE}
select stock_symbol, window_start, avg_gain, avg_loss, avg_gain / nullif(avg_loss, 0) as rs, rsi
from ({indicators_query("closes")})
"""

INDICATOR_TABLE = (
    f"with {CLOSES_CTE} select {INDICATOR_COLUMNS} from ({indicators_query('closes')})"
)

INDICATORS_WITH_COUNTS = f"with {CLOSES_CTE} select {INDICATOR_COLUMNS}, tick_count from ({indicators_query('closes')})"

MIXED_FEED_INDICATORS = f"""
with {MESSAGES_CTE}, records as (
    select seq, stock_symbol, ts, if(isfinite(closing_price), closing_price, null) as closing_price
    from messages where {HAS_SYMBOL_AND_TIME}
)
select {INDICATOR_COLUMNS} from ({indicators_query("records")})
"""

INDICATOR_REVISIONS = f"""
with {CLOSES_CTE}, on_time as (select * from closes where received_at <= ts + interval 120 second)
select stock_symbol, window_start, final.moving_average, final.rsi,
    live.moving_average as live_moving_average, live.rsi as live_rsi,
    final.tick_count - coalesce(live.tick_count, 0) as late_count
from ({indicators_query("closes")}) final
left join ({indicators_query("on_time")}) live using (stock_symbol, window_start)
"""
