"""DuckDB reference queries for the ``market`` plans."""

from tickloom.plans.common_sql import RETURNS_CTE, latest
from tickloom.plans.history_sql import LATEST_SIGNAL


def _latest_finite(column: str, table: str) -> str:
    condition = (
        f"r.stock_symbol = s.stock_symbol and r.ts is not null and isfinite({column})"
    )
    return f"{latest(column, table, condition)} as {column}"


_MARKET_CAP_CONDITION = "r.stock_symbol = b.stock_symbol and r.ts <= window_start and isfinite(market_cap) and market_cap > 0"
_PAIRS_CTE = f"""{RETURNS_CTE}, pairs as materialized (
    select a.stock_symbol, b.stock_symbol as peer_symbol, count(*) as shared_windows,
        corr(a.move, b.move) as correlation
    from bar_returns a join bar_returns b on a.window_start = b.window_start and a.stock_symbol <> b.stock_symbol
    group by all having count(*) >= 30 and min(a.move) < max(a.move) and min(b.move) < max(b.move)
)"""

STOCK_OVERVIEW = f"""
with overview as (
    select stock_symbol, {_latest_finite("closing_price", "ticks")}, {_latest_finite("market_cap", "fundamentals")},
        {_latest_finite("pe_ratio", "fundamentals")}, {_latest_finite("sentiment_score", "news_scores")}, action, reason
    from (select distinct stock_symbol from listed_symbols) s left join ({LATEST_SIGNAL}) on stock = stock_symbol
)
select *, if(market_cap is not null, rank() over (order by market_cap desc nulls last)::int, null) as cap_rank
from overview
"""

MARKET_INDEX = f"""
with {RETURNS_CTE}, members as (select *, {latest("market_cap", "fundamentals", _MARKET_CAP_CONDITION)} as weight from bar_returns b)
select window_start, count(*) as member_count, count(*) filter (move > 0) as advancers,
    count(*) filter (move < 0) as decliners, sum(move * weight) / sum(weight) as index_return,
    100 * exp(sum(index_return) over (order by window_start)) as index_level
from members where weight is not null group by 1
"""

MARKET_BETA = f"""
with {RETURNS_CTE}
select stock_symbol, count(*) as return_count,
    if(count(distinct market) > 1, covar_pop(move, market) / var_pop(market), null) as beta,
    if(count(distinct market) > 1 and count(distinct move) > 1, corr(move, market), null) as correlation
from (select *, avg(move) over (partition by window_start) as market from bar_returns)
group by 1 having count(*) >= 10
"""

CORRELATED_PEERS = f"""
with {_PAIRS_CTE}
select stock_symbol,
    row_number() over (partition by stock_symbol order by round(correlation, 9) desc, peer_symbol)::int as place,
    peer_symbol, shared_windows, correlation
from pairs qualify place <= 5
"""

COMOVEMENT_GROUPS = f"""
with recursive {_PAIRS_CTE}, reach as (
    select distinct stock_symbol, stock_symbol as reached from bars
    union
    select reach.stock_symbol, peer_symbol from reach join pairs on pairs.stock_symbol = reached and correlation > 0.6
)
select stock_symbol, min(reached) as group_symbol, count(*) as group_size from reach group by 1
"""
