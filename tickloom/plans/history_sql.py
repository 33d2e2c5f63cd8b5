"""DuckDB reference queries for the ``history`` plans."""

from tickloom.plans.common_sql import SIGNALS_CTE, window_start_sql


def stats_aggregates_sql(condition: str, order_by: str = "seq") -> str:
    """Build the SQL aggregate expressions for the statistics report, filtered by ``condition``."""
    return f"""count(*) filter ({condition}) as total_signals,
    count(*) filter ({condition} and action = 'BUY') as buy_signals,
    count(*) filter ({condition} and action = 'SELL') as sell_signals,
    arg_max(reason, {order_by}) filter ({condition}) as latest_reason"""


COUNT_AGGREGATES = "count(*) filter (action = 'BUY') as buy_count, count(*) filter (action = 'SELL') as sell_count"
_IS_RECENT = "ts >= (select max(received_at) from signal_posts) - interval 1 hour"
_ARRIVAL_WINDOW_SPEC = "partition by stock order by seq"

SIGNAL_STATS = f"with {SIGNALS_CTE} select stock, {stats_aggregates_sql(_IS_RECENT)} from signals group by stock"

RECENT_SIGNALS = (
    f"with {SIGNALS_CTE} select * exclude (received_at) from signals where {_IS_RECENT}"
)

SIGNAL_COUNTS = (
    f"with {SIGNALS_CTE} select stock, {COUNT_AGGREGATES} from signals group by stock"
)

LATEST_SIGNAL = f"""
with {SIGNALS_CTE} select * exclude (received_at) from signals qualify seq = max(seq) over (partition by stock)
"""

SIGNAL_STATES = f"""
with {SIGNALS_CTE}
from (select stock, count(*) as signal_count, {COUNT_AGGREGATES} from signals group by stock)
join ({LATEST_SIGNAL}) using (stock)
"""

HOURLY_SIGNAL_STATS = f"""
with {SIGNALS_CTE}, reports as (select distinct {window_start_sql("received_at", 60)} + interval 1 hour as as_of from signals)
select as_of, stock, {stats_aggregates_sql("ts >= as_of - interval 1 hour")}
from reports join signals on received_at < as_of
group by all
"""

SIGNAL_HISTORY = f"""
with {SIGNALS_CTE}
select seq, stock, row_number() over arrival as entry_number, action, reason, ts,
    count(*) filter (action = 'BUY') over arrival as buy_count,
    count(*) filter (action = 'SELL') over arrival as sell_count
from signals window arrival as ({_ARRIVAL_WINDOW_SPEC})
"""

SIGNAL_HISTORY_PAGES = f"""
select stock, (entry_number + 99) // 100 as page_number, list(struct_pack(action, reason, ts) order by seq) as history,
    count(*)::int as entry_count, (count(*) filter ({_IS_RECENT}))::int as recent_count
from ({SIGNAL_HISTORY}) group by 1, 2
"""

SIGNAL_RUNS = f"""
with {SIGNALS_CTE}, numbered as (
    select *, count(*) filter (starts) over ({_ARRIVAL_WINDOW_SPEC}) as run_number
    from (select *, action is distinct from lag(action) over ({_ARRIVAL_WINDOW_SPEC}) as starts from signals)
)
select stock, run_number, action, count(*) as signal_count, arg_min(reason, seq) as first_reason,
    arg_min(received_at, seq) as valid_from, lead(valid_from) over (partition by stock order by run_number) as valid_to
from numbered group by 1, 2, 3
"""

SIGNAL_ROLLUP = f"""
with {SIGNALS_CTE}, spread as (
    select grain, if(grain like 'date%', ts::date, null) as signal_date, if(grain like '%stock', stock, null) as stock,
        action, reason
    from (select *, unnest(['date_stock', 'date', 'stock', 'total']) as grain from signals)
)
select grain, signal_date, stock, count(*) as total_signals, count(*) filter (action = 'BUY') as buy_signals,
    count(*) filter (action = 'SELL') as sell_signals, count(*) filter (action = 'HOLD') as hold_signals,
    first(reason order by uses desc, reason) as top_reason
from (select *, count(*) over (partition by grain, signal_date, stock, reason) as uses from spread)
group by all
"""
