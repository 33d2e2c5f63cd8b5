"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from tickloom.plans.common_sql import (
    CLOSES_CTE,
    HAS_SYMBOL_AND_TIME,
    NEWS_CTE,
    SIGNALS_CTE,
    indicators_query,
    recursive_ema_query,
    signals_query,
    window_start_sql,
)
from tickloom.plans.history_sql import (
    COUNT_AGGREGATES,
    LATEST_SIGNAL,
    stats_aggregates_sql,
)
from tickloom.plans.indicators_sql import INDICATOR_COLUMNS
from tickloom.plans.ingestion_sql import MESSAGES_CTE, REQUESTS_CTE
from tickloom.plans.signals_sql import GENERATE_SIGNALS, posted_signals_query

_ON_TIME = "abs(epoch_us(ts) - epoch_us(received_at)) <= 120000000"


def _distinct_on_time(relation: str) -> str:
    return f"(select distinct * from {relation} where stock_symbol is not null and {_ON_TIME})"


def _sliding_windows(relation: str, num_steps: int) -> str:
    return f"""(
    select *, {window_start_sql("ts")} - to_minutes(5 * back) as window_start,
        window_start + to_minutes({5 * num_steps}) as window_end
    from (select *, unnest(range({num_steps})) as back from {relation}))"""


PUBLISHED_EVENTS = f"""
with {REQUESTS_CTE} select seq, stock_symbol, kind, body as message from checked where outcome = 'accepted'
"""

DISTINCT_TICKS = f"""
select distinct stock_symbol, ts, opening_price, closing_price, high, low, volume from ticks where {_ON_TIME}
"""

TOPIC_INDICATORS = f"""
with {MESSAGES_CTE}, closes as (select * from messages where is_tick and {HAS_SYMBOL_AND_TIME} and isfinite(closing_price))
select {INDICATOR_COLUMNS} from ({indicators_query("closes")})
"""

LIVE_EMA = f"with {CLOSES_CTE} select seq, stock_symbol, ts, ema from ({recursive_ema_query(_distinct_on_time('closes'))})"

LIVE_SIGNALS = f"""
with {CLOSES_CTE}, {NEWS_CTE} select * exclude (last_ts) from ({signals_query(_distinct_on_time("closes"), _distinct_on_time("news"))})
"""

PIPELINE_STATS = f"""
select stock, {COUNT_AGGREGATES},
    {stats_aggregates_sql("last_ts >= (select max(received_at) from feed_requests) - interval 1 hour", "window_start")}
from ({posted_signals_query(_ON_TIME)}) group by stock
"""

SUBSCRIBER_MESSAGES = f"""
with {SIGNALS_CTE}
select session_id, seq, stock, action, reason, ts
from signals join subscriber_sessions
    on connected_at <= received_at and (disconnected_at is null or received_at < disconnected_at)
"""

SIGNAL_SNAPSHOT = f"select stock, seq, action, reason, ts from ({LATEST_SIGNAL})"

SIGNAL_CHANGES = f"""
with {SIGNALS_CTE}
select seq, stock, lag(action) over (partition by stock order by seq) as previous_action, action, reason, ts
from signals qualify action is distinct from previous_action
"""

AGGREGATED_SIGNALS = f"with {SIGNALS_CTE} select stock, {COUNT_AGGREGATES}, count(*) as history_length from signals group by 1"

SLIDING_SIGNAL_STATS = f"""
with {SIGNALS_CTE}
select stock, window_start, window_end, {stats_aggregates_sql("true")} from {_sliding_windows("signals", 12)} group by all
"""

ORDER_BURSTS = f"""
with marked as (
    select *, ts > lag(ts) over (partition by stock_symbol order by ts, seq) + interval 60 second as starts
    from {_distinct_on_time("book_orders")}
)
select stock_symbol, min(ts) as first_ts, max(ts) as last_ts, count(*) as order_count,
    sum(if(order_type = 'buy' and quantity > 0, quantity, 0))::bigint as buy_quantity,
    sum(if(order_type = 'sell' and quantity > 0, quantity, 0))::bigint as sell_quantity
from (select *, count(*) filter (starts) over (partition by stock_symbol order by ts, seq) as burst from marked)
group by stock_symbol, burst
"""

SLIDING_SENTIMENT = f"""
with {NEWS_CTE}, items as (
    select *, if(isfinite(sentiment_magnitude) and sentiment_magnitude > 0, sentiment_magnitude, null) as weight
    from {_distinct_on_time("news")}
)
select stock_symbol, window_start, window_end, count(*) as news_count,
    count(*) filter (sentiment_score not between -0.5 and 0.5) as strong_count,
    sum(sentiment_score * weight) / sum(weight) as weighted_score
from {_sliding_windows("items", 6)} group by all
"""

STALE_ALERTS = f"""
with times as (select distinct stock_symbol, ts from {_distinct_on_time("ticks")})
select stock_symbol, ts as last_tick_ts, ts + interval 600 second as alert_ts
from times qualify coalesce(lead(ts) over (partition by stock_symbol order by ts), max(ts) over ()) > alert_ts
"""

NEWS_VOLUME = f"""
select n.seq, n.stock_symbol, n.ts, count(t.seq) as tick_count, sum(greatest(volume, 0))::bigint as volume
from {_distinct_on_time("news_scores")} n
left join {_distinct_on_time("ticks")} t on t.stock_symbol = n.stock_symbol and t.ts >= n.ts and t.ts < n.ts + interval 60 second
group by all
"""

_RUNNING_COUNTERS = """
    count(*) filter (action = 'BUY') over so_far as buy_count,
    count(*) filter (action = 'SELL') over so_far as sell_count"""


def _is_connected_at(ts_expr: str) -> str:
    return f"connected_at <= {ts_expr} and (disconnected_at is null or {ts_expr} < disconnected_at)"


RECEIVED_SIGNALS = f"""
with made as materialized ({posted_signals_query(_ON_TIME)})
select 'aggregator' as recipient, stock, window_start, action, reason, last_ts as ts, {_RUNNING_COUNTERS}
from made window so_far as (partition by stock order by window_start)
union all
select session_id::varchar, stock, window_start, action, reason, last_ts, null, null
from made join subscriber_sessions on {_is_connected_at("window_end + interval 120 second")}
"""

POST_OUTCOMES = f"""
with decided as materialized ({GENERATE_SIGNALS}), delivered as (
    select seq, (select count(*) from subscriber_sessions where {_is_connected_at("received_at")}) as subscriber_count,
        {_RUNNING_COUNTERS}
    from decided join indicator_posts using (seq) where isfinite(timestamp)
    window so_far as (partition by stock order by seq)
)
select seq,
    case when action is null then 'rejected' when buy_count is null then 'failed' else 'delivered' end as outcome,
    stock, action, reason, timestamp, subscriber_count, buy_count, sell_count
from indicator_posts left join decided using (seq) left join delivered using (seq)
"""
