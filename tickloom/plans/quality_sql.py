"""DuckDB SQL for the exact results of ``quality``."""

from tickloom.plans.common_sql import CLOSES_CTE, window_start_sql
from tickloom.plans.ingestion_sql import REQUESTS_CTE

REJECT_REPORT = f"""
with {REQUESTS_CTE}, counts as (
    select {window_start_sql("received_at", 60)} as hour_start, coalesce(sender, 'unknown') as sender, outcome,
        count(*) as request_count
    from checked group by 1, 2, 3
)
select *, request_count / sum(request_count) over (partition by hour_start, sender) as share from counts
"""

FEED_SCHEMA_DRIFT = f"""
with {REQUESTS_CTE}
select coalesce(kind, 'unknown') as kind, member.key as field_name,
    case when member.type = 'VARCHAR' then 'string'
         when member.type in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
         else lower(member.type) end as json_type,
    count(*) as request_count, min(received_at) as first_seen, max(received_at) as last_seen
from requests, json_each(doc) member
group by 1, 2, 3
"""

TICK_VERDICTS = """
select seq, verdict, if(verdict = 'resend', first_seq, null) as original_seq
from (
    select seq,
        min(seq) over (partition by stock_symbol, ts, opening_price, closing_price, high, low, volume) as first_seq,
        case when ts is null then 'time'
             when stock_symbol is null or stock_symbol not in (from listed_symbols) then 'symbol'
             when len([p for p in [opening_price, closing_price, high, low] if isfinite(p) and p > 0]) < 4 then 'price'
             when high < opening_price or high < closing_price then 'range'
             when low > opening_price or low > closing_price then 'range'
             when volume is null or volume < 0 then 'volume'
             when seq > first_seq then 'resend'
             else 'clean' end as verdict
    from ticks
)
"""

BAD_PRINTS = f"""
with recursive {CLOSES_CTE}, passes as (
    select seq, stock_symbol, ts, closing_price, {window_start_sql("ts", 60)} as hour_start, 0 as pass, false as removed
    from closes
    union all
    select * from (
        select seq, stock_symbol, ts, closing_price, hour_start, pass + 1,
            abs(closing_price - avg(closing_price) over peers)
                > 4 * stddev_pop(closing_price) over peers + 1e-6 as too_far
        from passes where not removed window peers as (partition by stock_symbol, hour_start)
    ) qualify bool_or(too_far) over (partition by stock_symbol, hour_start)
)
select seq, stock_symbol, ts, closing_price, pass as removed_in from passes where removed
"""

OUT_OF_ORDER_PROFILE = """
select stock_symbol, count(*) as tick_count, count(*) filter (lag > 0) as out_of_order_count,
    count(*) filter (lag > 10) as over_10s_count, count(*) filter (lag > 120) as over_120s_count,
    max(lag) as max_lag_seconds
from (
    select stock_symbol, greatest(max(epoch_us(ts)) over earlier - epoch_us(ts), 0) / 1e6 as lag
    from ticks where stock_symbol is not null and ts <= received_at
    window earlier as (partition by stock_symbol order by seq rows between unbounded preceding and 1 preceding)
)
group by all
"""
