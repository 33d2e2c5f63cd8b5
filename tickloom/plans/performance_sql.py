"""DuckDB reference queries for the ``performance`` plans that produce exact results."""

from tickloom.plans.common_sql import PRICES_CTE, TICK_WINDOW_SPEC, window_start_sql

DAILY_PERFORMANCE = f"""
with {PRICES_CTE}, moves as (
    select *, ts::date as trade_date,
        ln(closing_price / lag(closing_price) over (partition by stock_symbol, ts::date order by ts, seq)) as move
    from prices
), days as (
    select stock_symbol, trade_date, count(*) as tick_count, sum(greatest(volume, 0))::bigint as volume,
        last(closing_price order by ts, seq) as closing_price, sqrt(coalesce(sum(move * move), 0)) as volatility
    from moves group by all
)
select * exclude (volatility),
    closing_price / lag(closing_price) over (partition by stock_symbol order by trade_date) - 1 as day_return,
    volatility as realized_volatility
from days
"""

MAX_DRAWDOWN = f"""
with {PRICES_CTE}, falls as (
    select *, max(closing_price) over ({TICK_WINDOW_SPEC}) as peak, 1 - closing_price / peak as depth from prices
), troughs as (
    select * from falls qualify row_number() over (partition by stock_symbol order by depth desc, ts, seq) = 1
)
select stock_symbol, depth as max_drawdown,
    min(p.ts) filter (depth > 0 and p.closing_price = peak) as peak_ts, min(t.ts) filter (depth > 0) as trough_ts,
    min(p.ts) filter (depth > 0 and p.closing_price >= peak and (p.ts, p.seq) > (t.ts, t.seq)) as recovered_ts
from troughs t join prices p using (stock_symbol) group by all
"""

TOP_MOVERS = f"""
with {PRICES_CTE}, hours as (
    select {window_start_sql("ts", 60)} as hour_start, stock_symbol,
        last(closing_price order by ts, seq) / first(closing_price order by ts, seq) - 1 as hour_return
    from prices group by all
)
select hour_start, if(hour_return > 0, 'gainer', 'loser') as direction,
    row_number() over (partition by hour_start, direction order by abs(hour_return) desc, stock_symbol)::int as place,
    stock_symbol, hour_return
from hours where hour_return <> 0 qualify place <= 10
"""

PRICE_MOVE_ALERTS = f"""
with recursive {PRICES_CTE}, numbered as materialized (
    select seq, stock_symbol, ts, closing_price, row_number() over ({TICK_WINDOW_SPEC}) as n from prices
), walk as (
    select *, closing_price as anchor_price, null::varchar as direction from numbered where n = 1
    union all
    select t.*, if(w.direction is null, w.anchor_price, w.closing_price) as anchor,
        case when t.closing_price > anchor * 1.05 + 1e-8 then 'up'
             when t.closing_price < anchor * 0.95 - 1e-8 then 'down' end
    from walk w join numbered t on t.stock_symbol = w.stock_symbol and t.n = w.n + 1
)
select * exclude (n) from walk where direction is not null
"""
