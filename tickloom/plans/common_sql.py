"""SQL fragments shared by the DuckDB reference queries. Each ``*_CTE`` constant defines one or more CTEs."""


def window_start_sql(ts: str, minutes: int | str = 5) -> str:
    """Build an expression for the start of the epoch-aligned window that contains a timestamp."""
    return f"time_bucket(to_minutes({minutes}), {ts}::timestamp, timestamp '1970-01-01')::timestamptz"


def indicators_query(ticks: str) -> str:
    """Build a query for the indicators per symbol and window, including the values of each window's last tick."""
    return f"""
    select stock_symbol, {window_start_sql("ts")} as window_start, window_start + interval 5 minute as window_end,
        count(*) as tick_count, avg(closing_price) as moving_average,
        avg(greatest(change, 0)) as avg_gain, avg(greatest(-change, 0)) as avg_loss,
        if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) as rsi,
        last(closing_price - change * 13 / 15 order by ts, seq) as ema,
        last(closing_price order by ts, seq) as last_close,
        last(seq order by ts, seq) as last_seq, max(ts) as last_ts
    from (
        select *, coalesce(closing_price - lag(closing_price) over ({TICK_WINDOW_SPEC}), 0) as change from {ticks}
    )
    group by 1, 2"""


def decision(tolerance: str) -> str:
    """Build the expressions that derive ``action`` and ``reason`` from a row's indicators."""
    case_expr = f"""case
        when sentiment_score < -0.5 - {tolerance} then ['SELL', 'Negative Sentiment']
        when sentiment_score > 0.5 + {tolerance} then ['BUY', 'Positive Sentiment']
        when rsi > 70 + {tolerance} then ['SELL', 'Overbought (RSI > 70)']
        when rsi < 30 - {tolerance} then ['BUY', 'Oversold (RSI < 30)']
        when closing_price > ema * 1.05 + {tolerance} then ['SELL', 'Price 5% above EMA']
        when closing_price < ema * 0.95 - {tolerance} then ['BUY', 'Price 5% below EMA']
        else ['HOLD', 'No signal'] end"""
    return f"({case_expr})[1] as action, ({case_expr})[2] as reason"


def latest(column: str, table: str, condition: str) -> str:
    """Build a subquery that selects ``column`` from the latest matching row ``r``, ordered by ``ts`` and ``seq``."""
    return f"(select {column} from {table} r where {condition} order by r.ts desc, r.seq desc limit 1)"


def asof_condition(left_alias: str, ts: str = "ts") -> str:
    """Build the as-of join condition: ``r`` has the left row's symbol and is up to five minutes older."""
    return f"r.stock_symbol = {left_alias}.stock_symbol and r.ts between {left_alias}.{ts} - interval 5 minute and {left_alias}.{ts}"


def forward_return_sql(left_alias: str, minutes: int | str) -> str:
    """Build an expression for the log return from a row's as-of price to the last of ``prices`` in the next ``minutes``."""
    within_horizon = f"r.stock_symbol = {left_alias}.stock_symbol and r.ts > {left_alias}.ts and r.ts <= {left_alias}.ts + to_minutes({minutes})"
    return f"ln({latest('closing_price', 'prices', within_horizon)} / {latest('closing_price', 'prices', asof_condition(left_alias))})"


def signals_query(ticks: str, news: str) -> str:
    """Build a query for the signal per stock and window, with the last tick's timestamp as ``last_ts``."""
    return f"""
    select stock_symbol as stock, window_start, window_end, closing_price, moving_average, ema, rsi,
        sentiment_score, {decision("1e-8")}, last_ts
    from (
        select *, last_close as closing_price,
            {latest("sentiment_score", news, asof_condition("w", "last_ts"))} as sentiment_score
        from ({indicators_query(ticks)}) w
    )"""


def recursive_ema_query(ticks: str, periods: str = "[14]") -> str:
    """Build a query for the standard recursive ``ema`` and ``previous_ema`` per tick and ``period``."""
    return f"""
    with recursive numbered as materialized (
        select seq, stock_symbol, ts, closing_price, row_number() over ({TICK_WINDOW_SPEC}) as n from {ticks}
    ), walk as (
        select *, unnest({periods}) as period, null::double as previous_ema, closing_price as ema
        from numbered where n = 1
        union all
        select t.*, w.period, w.ema, w.ema + (t.closing_price - w.ema) * 2 / (w.period + 1)
        from walk w join numbered t on t.stock_symbol = w.stock_symbol and t.n = w.n + 1
    )
    select * from walk"""


def json_number(key: str) -> str:
    """Build an expression that extracts a top-level field of ``doc``, or null if it is not a JSON number."""
    is_number = f"json_type(doc, '$.{key}') in ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(doc ->> '{key}' as double), null)"


def json_text(key: str) -> str:
    """Build an expression that extracts a top-level field of ``doc``, or null if it is not a JSON string."""
    return f"if(json_type(doc, '$.{key}') = 'VARCHAR', doc ->> '{key}', null)"


def documents_query(table: str, json_column: str = "body") -> str:
    """Build a query that parses ``json_column`` into ``doc``, which is null unless the value is a JSON object."""
    parsed = f"try_cast({json_column} as json)"
    return f"select *, if(json_type({parsed}) = 'OBJECT', {parsed}, null) as doc from {table}"


TICK_WINDOW_SPEC = "partition by stock_symbol order by ts, seq"
BAR_WINDOW_SPEC = "partition by stock_symbol order by window_start"
HAS_SYMBOL_AND_TIME = "stock_symbol is not null and ts is not null"
WIRE_TIME = f"""if({json_number("timestamp")} between 0 and 4e9,
    make_timestamp(try_cast(round({json_number("timestamp")} * 1e6) as bigint))::timestamptz, null)"""

CLOSES_CTE = f"closes as (select * from ticks where {HAS_SYMBOL_AND_TIME} and isfinite(closing_price))"
PRICES_CTE = f"prices as (select * from ticks where {HAS_SYMBOL_AND_TIME} and isfinite(closing_price) and closing_price > 0)"
NEWS_CTE = f"news as (select distinct * from news_scores where {HAS_SYMBOL_AND_TIME} and isfinite(sentiment_score))"
SIGNALS_CTE = """signals as (
    select * from signal_posts
    where stock is not null and action is not null and reason is not null and ts is not null
)"""
BARS_CTE = f"""{PRICES_CTE}, bars as materialized (
    select *, row_number() over ({BAR_WINDOW_SPEC}) as n
    from (
        select stock_symbol, {window_start_sql("ts")} as window_start, last(closing_price order by ts, seq) as closing_price
        from prices group by all
    )
)"""
RETURNS_CTE = f"""{BARS_CTE}, bar_returns as (
    select stock_symbol, window_start, ln(closing_price / lag(closing_price) over ({BAR_WINDOW_SPEC})) as move
    from bars qualify move is not null
)"""
