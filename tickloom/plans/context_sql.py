"""DuckDB reference queries for the ``context`` plans."""

from tickloom.plans.common_sql import (
    CLOSES_CTE,
    HAS_SYMBOL_AND_TIME,
    NEWS_CTE,
    PRICES_CTE,
    asof_condition,
    forward_return_sql,
    latest,
    window_start_sql,
)

_ORDERS_CTE = f"""placed as (
    select distinct *, {window_start_sql("ts")} as window_start from book_orders
    where {HAS_SYMBOL_AND_TIME} and order_type in ('buy', 'sell') and isfinite(price) and price > 0 and quantity > 0
)"""

ASOF_SENTIMENT = f"""
with {CLOSES_CTE}, {NEWS_CTE}
select t.seq, t.stock_symbol, t.ts, r.seq as news_seq, sentiment_score, sentiment_magnitude
from closes t left join news r on {asof_condition("t")}
qualify row_number() over (partition by t.seq order by r.ts desc, r.seq desc) = 1
"""

ASOF_MACRO_CONTEXT = f"""
with {CLOSES_CTE}, readings as (select * from macro_readings where indicator_name is not null and isfinite(value))
select t.seq, t.stock_symbol, t.ts, indicator_name, value, r.ts as reading_ts
from closes t left join readings r on r.ts between t.ts - interval 5 minute and t.ts
qualify row_number() over (partition by t.seq order by r.ts desc, r.seq desc) = 1
"""

NEWS_PRICE_REACTION = f"""
with {PRICES_CTE}, {NEWS_CTE}
select seq, stock_symbol,
    case when sentiment_score > 0.5 then 'positive' when sentiment_score < -0.5 then 'negative'
         else 'neutral' end as tone,
    {latest("closing_price", "prices", asof_condition("news"))} as price_before,
    {forward_return_sql("news", 5)} as return_5m, {forward_return_sql("news", 30)} as return_30m
from news
"""

SENTIMENT_IMPACT = f"""
with {PRICES_CTE}, {NEWS_CTE}, items as (select stock_symbol, sentiment_score as x, {forward_return_sql("news", 15)} as y from news)
select stock_symbol, count(*) as news_count, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept,
    if(count(distinct y) > 1, regr_r2(y, x), null) as r_squared
from items where y is not null
group by 1 having count(*) >= 3 and count(distinct x) > 1
"""

ORDER_FLOW_IMBALANCE = f"""
with {_ORDERS_CTE}, sides as (
    select *, if(order_type = 'buy', quantity, null) as bought, if(order_type = 'sell', quantity, null) as sold
    from placed
), windows as (
    select stock_symbol, window_start,
        coalesce(sum(bought), 0)::bigint as buy_quantity, coalesce(sum(sold), 0)::bigint as sell_quantity,
        sum(price * bought) / sum(bought) as buy_price, sum(price * sold) / sum(sold) as sell_price
    from sides group by all
)
select *, (buy_quantity - sell_quantity) / (buy_quantity + sell_quantity) as imbalance,
    sum(buy_quantity - sell_quantity) over so_far::bigint as day_net_quantity
from windows window so_far as (partition by stock_symbol, window_start::date order by window_start)
"""

ORDER_PRICE_LEVELS = f"""
with {_ORDERS_CTE}, levels as (
    select stock_symbol, window_start, order_type, price, count(*) as order_count, sum(quantity)::bigint as quantity
    from placed group by all
)
select stock_symbol, window_start, order_type, row_number() over book::int as level_number, price, order_count,
    quantity, sum(quantity) over book::bigint as cumulative_quantity
from levels
window book as (partition by stock_symbol, window_start, order_type order by if(order_type = 'buy', -price, price))
qualify level_number <= 5
"""

VALUATION_VERSIONS = f"""
with readings as (
    select stock_symbol, ts, if(isfinite(market_cap), market_cap, null) as market_cap,
        if(isfinite(pe_ratio), pe_ratio, null) as pe_ratio
    from fundamentals where {HAS_SYMBOL_AND_TIME}
    qualify row_number() over (partition by stock_symbol, ts order by seq desc) = 1
), starts as (
    select * from readings window along as (partition by stock_symbol order by ts)
    qualify row_number() over along = 1 or market_cap is distinct from lag(market_cap) over along
        or pe_ratio is distinct from lag(pe_ratio) over along
)
select stock_symbol, ts as valid_from, lead(ts) over (partition by stock_symbol order by ts) as valid_to,
    market_cap, pe_ratio
from starts
"""
