"""DuckDB SQL for the results of ``signals``."""

from tickloom.operators.records import RECORD_FIELDS, REQUIRED_FIELDS
from tickloom.plans.common_sql import (
    CLOSES_CTE,
    NEWS_CTE,
    SIGNALS_CTE,
    decision,
    documents_query,
    indicators_query,
    json_number,
    asof_condition,
    latest,
    recursive_ema_query,
    signals_query,
)
from tickloom.plans.ingestion_sql import REQUESTS_CTE


def _band_action(ema: str, tolerance: str) -> str:
    return f"""case when closing_price > {ema} * 1.05 + {tolerance} then 'SELL'
        when closing_price < {ema} * 0.95 - {tolerance} then 'BUY' else 'HOLD' end"""


def _posted_number(key: str) -> str:
    return f"nullif(try_cast(doc ->> '{key}' as double), 'NaN'::double) as {key}"


def posted_signals_query(condition: str = "true") -> str:
    """Build a query that computes signals from the accepted requests matching ``condition``."""
    return f"""
    with {REQUESTS_CTE}, events as (
        select seq, kind, stock_symbol, ts,
            {json_number("closing_price")} as close, {json_number("sentiment_score")} as score
        from checked where outcome = 'accepted' and ts is not null and {condition}
    ), closes as (select *, close as closing_price from events where kind = 'tick' and isfinite(close)),
    news as (select *, score as sentiment_score from events where kind = 'news_sentiment' and isfinite(score))
    {signals_query("closes", "news")}"""


TRADING_SIGNALS = f"with {CLOSES_CTE}, {NEWS_CTE} select * exclude (last_ts) from ({signals_query('closes', 'news')})"

FEED_TO_SIGNALS = f"select * exclude (last_ts) from ({posted_signals_query()})"

EMA_VARIANT_SIGNALS = f"""
with {CLOSES_CTE}
select w.stock_symbol, window_start, closing_price, w.ema as one_step_ema, t.ema as recursive_ema,
    {_band_action("w.ema", "1e-8")} as one_step_action, {_band_action("t.ema", "1e-8")} as recursive_action
from ({indicators_query("closes")}) w join ({recursive_ema_query("closes")}) t on t.seq = w.last_seq
"""

RECURSIVE_EMA_SIGNALS = f"""
select *, {decision("1e-8")}
from (
    select s.* exclude (action, reason) replace (v.recursive_ema as ema)
    from ({TRADING_SIGNALS}) s
    join ({EMA_VARIANT_SIGNALS}) v on v.stock_symbol = s.stock and v.window_start = s.window_start
)
"""

CHECK_INDICATOR_RECORDS = rf"""
with names as (
    select seq, doc, unnest({list(RECORD_FIELDS)}) as name, unnest(range({len(RECORD_FIELDS)})) as place
    from ({documents_query("indicator_posts")})
), fields as (
    select seq, name, place,
        if(name = 'moving_avg' and not json_exists(doc, '$.moving_avg'), '$.moving_average', '$.' || name) as path,
        coalesce(json_type(doc, path), 'NULL') as type, doc ->> path as text, try_cast(text as double) as number,
        case when name in ('stock_symbol', 'order_type', 'indicator_name') then type = 'VARCHAR'
             when not regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') then false
             when name in ('volume', 'quantity') then number = floor(number) and try_cast(text as bigint) is not null
             else true end as fits
    from names
), problems as (
    select seq,
        string_agg(name, ',' order by place) filter (type = 'NULL' and name in {REQUIRED_FIELDS}) as missing,
        string_agg(name, ',' order by place) filter (type <> 'NULL' and not fits) as mistyped
    from fields group by seq
)
select seq, missing is null and mistyped is null as valid,
    coalesce(missing, '') as missing_fields, coalesce(mistyped, '') as mistyped_fields
from problems
"""

GENERATE_SIGNALS = f"""
select seq, doc ->> 'stock_symbol' as stock, {decision("0")}, try_cast(doc ->> 'timestamp' as double) as timestamp
from (
    select seq, doc, {", ".join(map(_posted_number, ["closing_price", "ema", "rsi", "sentiment_score"]))}
    from ({documents_query("indicator_posts")})
    where seq in (select seq from ({CHECK_INDICATOR_RECORDS}) where valid)
)
"""

REJECTED_SIGNALS = """
select *, concat_ws(',', if(stock is null, 'stock', null), if(action is null, 'action', null),
    if(reason is null, 'reason', null), if(ts is null, 'ts', null)) as missing_fields
from signal_posts where missing_fields <> ''
"""

FORWARD_SIGNALS = f"""
with {SIGNALS_CTE}
select seq, stock, action, reason, ts, if(minute(received_at) < 5, 'failed', 'delivered') as outcome from signals
"""

INDICATOR_RECORDS = f"""
with {CLOSES_CTE}, records as (
    select w.stock_symbol, window_start, ts, opening_price, closing_price, high, low, volume,
        moving_average as moving_avg, ema, rsi,
        {latest("struct_pack(order_type, price, quantity)", "book_orders", asof_condition("t"))} as placed,
        {latest("struct_pack(sentiment_score, sentiment_magnitude)", "news_scores", asof_condition("t"))} as news,
        {latest("struct_pack(market_cap, pe_ratio)", "fundamentals", asof_condition("t"))} as valuation
    from ({indicators_query("closes")}) w join closes t on t.seq = w.last_seq
)
select * exclude (placed, news, valuation), placed.*, news.*, valuation.* from records
"""

SIGNAL_RULE_CONFLICTS = f"""
with records as (
    select {json_number("closing_price")} as closing_price, {json_number("ema")} as ema,
        {json_number("rsi")} as rsi, {json_number("sentiment_score")} as score
    from ({documents_query("indicator_posts")})
), votes as (
    select case when score < -0.5 then 'SELL' when score > 0.5 then 'BUY' else 'HOLD' end as sentiment_vote,
        case when rsi > 70 then 'SELL' when rsi < 30 then 'BUY' else 'HOLD' end as rsi_vote,
        {_band_action("ema", "0")} as band_vote
    from records where closing_price is not null and ema is not null and rsi is not null
)
select *, coalesce(nullif(sentiment_vote, 'HOLD'), nullif(rsi_vote, 'HOLD'), band_vote) as action,
    count(*) as record_count, count(*) / (select count(*) from votes) as share
from votes group by 1, 2, 3
"""
