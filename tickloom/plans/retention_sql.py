"""DuckDB SQL for the results of ``retention``."""

from tickloom.plans.common_sql import HAS_SYMBOL_AND_TIME, window_start_sql

RETAINED_TICKS = f"""
with closes as (
    select *, ts >= date_trunc('day', max(received_at) over ()) - interval 7 day as is_recent
    from tick_history where {HAS_SYMBOL_AND_TIME} and isfinite(closing_price)
)
select if(is_recent, 'tick', 'summary') as tier, stock_symbol, if(is_recent, ts, {window_start_sql("ts")}) as start_ts,
    last(seq order by ts, seq) as last_seq, count(*) as tick_count,
    first(closing_price order by ts, seq) as first_close, last(closing_price order by ts, seq) as last_close,
    min(closing_price) as min_close, max(closing_price) as max_close, avg(closing_price) as mean_close,
    sum(greatest(volume, 0))::bigint as volume
from closes group by 1, 2, 3, if(is_recent, seq, null)
"""
