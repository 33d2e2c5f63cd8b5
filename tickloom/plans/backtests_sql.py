"""DuckDB reference queries for ``backtests``."""

from tickloom.plans.common_sql import (
    BAR_WINDOW_SPEC,
    PRICES_CTE,
    SIGNALS_CTE,
    TICK_WINDOW_SPEC,
    indicators_query,
    forward_return_sql,
    latest,
)

_TRADES_CTE = f"{SIGNALS_CTE}, trades as (select *, stock as stock_symbol from signals where action in ('BUY', 'SELL'))"

SIGNAL_HIT_RATES = f"""
with {PRICES_CTE}, {_TRADES_CTE}, gains as (
    select action, reason, horizon_minutes, if(action = 'BUY', 1, -1) * {forward_return_sql("s", "horizon_minutes")} as gain
    from (select *, unnest([5, 15, 60]) as horizon_minutes from trades) s
)
select action, reason, horizon_minutes, count(*) as signal_count, avg((gain > 0)::int) as hit_rate,
    avg(gain) as mean_gain
from gains where gain is not null group by all
"""

SIGNAL_ROUND_TRIPS = f"""
with {PRICES_CTE}, {_TRADES_CTE}, priced as (
    select *, {latest("closing_price", "prices", "r.stock_symbol = s.stock and r.ts <= s.ts")} as price from trades s
), turns as (
    select * from priced where price is not null qualify action <> lag(action, 1, 'SELL') over ({TICK_WINDOW_SPEC})
)
select stock, seq as entry_seq, price as entry_price, lead(seq) over ({TICK_WINDOW_SPEC}) as exit_seq,
    lead(price) over ({TICK_WINDOW_SPEC}) as exit_price, exit_price / price - 1 as trade_return
from turns qualify action = 'BUY'
"""

RSI_THRESHOLD_SWEEP = f"""
with {PRICES_CTE}, moves as (
    select rsi, ln(lead(last_close) over ({BAR_WINDOW_SPEC}) / last_close) as move
    from ({indicators_query("prices")}) qualify move is not null
), trades as (
    select oversold, overbought, move,
        case when rsi < oversold - 1e-8 then 1 when rsi > overbought + 1e-8 then -1 end as side
    from (select oversold, unnest([60, 70, 80, 90]) as overbought from unnest([10, 20, 30, 40]) t(oversold))
    left join moves on true
)
select oversold, overbought, count(*) filter (side = 1) as buy_count, count(*) filter (side = -1) as sell_count,
    avg((side * move > 0)::int) as hit_rate, avg(side * move) as mean_gain
from trades group by all
"""
