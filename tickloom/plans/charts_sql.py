"""DuckDB reference queries for ``charts``."""

from tickloom.plans.common_sql import (
    BAR_WINDOW_SPEC,
    BARS_CTE,
    PRICES_CTE,
    window_start_sql,
)


def _price_or_close(price: str) -> str:
    return f"if(isfinite({price}) and {price} > 0, {price}, closing_price)"


OHLCV_BARS = f"""
with {PRICES_CTE}
select stock_symbol, bar_minutes, {window_start_sql("ts", "bar_minutes")} as window_start,
    first({_price_or_close("opening_price")} order by ts, seq) as opening_price,
    max({_price_or_close("high")}) as high, min({_price_or_close("low")}) as low,
    last(closing_price order by ts, seq) as closing_price,
    coalesce(sum(volume) filter (volume > 0), 0)::bigint as volume,
    weighted_avg(closing_price, if(volume > 0, volume, null)) as vwap, count(*) as tick_count
from (select *, unnest([1, 5, 60, 1440]) as bar_minutes from prices)
group by 1, 2, 3
"""

GAP_FILLED_CLOSES = f"""
with {BARS_CTE}, grid as (
    select stock_symbol, unnest(generate_series(min(window_start), max(window_start), interval 5 minute)) as start
    from bars group by stock_symbol, window_start::date
)
select grid.stock_symbol, start as window_start, closing_price,
    (date_diff('minute', bars.window_start, start) // 5)::int as stale_windows
from grid asof join bars on bars.stock_symbol = grid.stock_symbol and bars.window_start <= start
"""

VOLATILITY_BANDS = f"""
with {BARS_CTE}
select stock_symbol, window_start, closing_price, avg(closing_price) over recent as middle_band,
    middle_band + 2 * stddev_pop(closing_price) over recent as upper_band,
    middle_band - 2 * stddev_pop(closing_price) over recent as lower_band,
    case when closing_price > upper_band + 1e-8 then 'above'
         when closing_price < lower_band - 1e-8 then 'below' else 'inside' end as band_side
from bars window recent as ({BAR_WINDOW_SPEC} rows 19 preceding) qualify n >= 20
"""

AVERAGE_CROSSOVERS = f"""
with {BARS_CTE}, averages as (
    select *, avg(closing_price) over ({BAR_WINDOW_SPEC} rows 4 preceding) as fast_average,
        avg(closing_price) over ({BAR_WINDOW_SPEC} rows 19 preceding) as slow_average
    from bars
)
select stock_symbol, window_start, if(fast_average > slow_average, 'up', 'down') as direction,
    fast_average, slow_average
from averages where n >= 20 and abs(fast_average - slow_average) > 1e-8
qualify direction <> lag(direction) over ({BAR_WINDOW_SPEC})
"""

MACD = f"""
with recursive {BARS_CTE}, walk as (
    select stock_symbol, window_start, n, closing_price as fast_ema, closing_price as slow_ema, 0::double as signal_line
    from bars where n = 1
    union all
    select b.stock_symbol, b.window_start, b.n,
        fast_ema + (closing_price - fast_ema) * 2 / 13 as fast, slow_ema + (closing_price - slow_ema) * 2 / 27 as slow,
        signal_line + (fast - slow - signal_line) * 2 / 10
    from walk w join bars b on b.stock_symbol = w.stock_symbol and b.n = w.n + 1
)
select stock_symbol, window_start, fast_ema, slow_ema, fast_ema - slow_ema as macd, signal_line from walk
"""

SMOOTHED_RSI = f"""
with recursive {BARS_CTE}, changes as materialized (
    select *, closing_price - lag(closing_price) over ({BAR_WINDOW_SPEC}) as change from bars
), walk as (
    select stock_symbol, max(window_start) as window_start, max(n) as n,
        avg(greatest(change, 0)) as gain, avg(greatest(-change, 0)) as loss
    from changes where n between 2 and 15 group by 1 having count(*) = 14
    union all
    select c.stock_symbol, c.window_start, c.n,
        (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    from walk w join changes c on c.stock_symbol = w.stock_symbol and c.n = w.n + 1
)
select stock_symbol, window_start, if(loss = 0, 100, 100 * gain / (gain + loss)) as rsi from walk
"""
