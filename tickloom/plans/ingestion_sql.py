"""DuckDB reference queries for the ``ingestion`` plans.

DuckDB's JSON parser accepts unquoted NaN and trailing commas, and uses the first occurrence of a duplicate key,
so these queries match the plans only for input that contains none of those.
"""

from tickloom.plans.common_sql import WIRE_TIME, documents_query, json_number, json_text
from tickloom.schemas import EVENT_FIELDS, KIND_FIELDS, TAGGED_KINDS, field_type


def _typed_field_sql(name: str) -> str:
    bigint_sql = f"if(json_type(doc, '$.{name}') in ('BIGINT', 'UBIGINT'), try_cast(doc ->> '{name}' as bigint), null)"
    return {
        "string": json_text(name),
        "bigint": bigint_sql,
        "double": json_number(name),
    }[field_type(name)]


_REQUIRED_KEY_CASES = " ".join(
    f"when '{kind}' then {list(fields)}" for kind, fields in KIND_FIELDS.items()
)

REQUESTS_CTE = f"""requests as materialized (
    select *, {json_text("stock_symbol")} as stock_symbol, {WIRE_TIME} as ts,
        case when not json_exists(doc, '$.data_type') then 'tick'
             when {json_text("data_type")} in {TAGGED_KINDS} then doc ->> 'data_type' end as kind
    from ({documents_query("feed_requests")})
), checked as materialized (
    select *, [k for k in (case kind {_REQUIRED_KEY_CASES} end) if not list_contains(json_keys(doc), k)][1] as absent,
        case when doc is null then 'not_object'
             when not json_exists(doc, '$.timestamp') then 'timestamp'
             when not is_listed then 'symbol'
             when kind is null then 'data_type'
             when absent is not null then 'field'
             else 'accepted' end as outcome
    from (select *, coalesce(stock_symbol in (from listed_symbols), false) as is_listed from requests)
)"""

MESSAGES_CTE = f"""messages as (
    select seq, doc is not null as parsed, {json_text("data_type")} as data_type,
        {json_text("stock_symbol")} as stock_symbol, {WIRE_TIME} as ts,
        {", ".join(f"{_typed_field_sql(name)} as {name}" for name in EVENT_FIELDS)},
        not json_exists(doc, '$.data_type') as is_tick
    from ({documents_query("topic_messages", "try(decode(payload))")})
)"""

INGEST_FEED = f"""
with {REQUESTS_CTE}
select seq, if(outcome = 'accepted', 200, 400) as status, if(outcome = 'accepted', kind, null) as kind,
    if(outcome = 'accepted', 'Data received!', 'Invalid data: ' || case outcome
        when 'not_object' then 'not a JSON object'
        when 'timestamp' then 'missing timestamp'
        when 'symbol' then 'missing or invalid stock_symbol'
        when 'data_type' then 'unknown data_type'
        else 'missing ' || absent || if(kind = 'tick', '', ' for ' || kind) end) as message
from checked
"""

LOAD_FEED_TABLES = f"""
with {REQUESTS_CTE}
select kind, ts::date as event_date, count(*) as event_count, min(ts) as first_ts, max(ts) as last_ts
from checked
where ts is not null and kind is not null and absent is null and (is_listed or kind = 'economic_indicator')
group by all
"""

PARSE_TOPIC_EVENTS = f"with {MESSAGES_CTE} select * exclude (is_tick) from messages"

MERGE_FEEDS = """
select 'tick' as kind, seq, received_at, stock_symbol, * exclude (seq, received_at, stock_symbol) from ticks
union all by name select 'order_book' as kind, * from book_orders
union all by name select 'news_sentiment' as kind, * from news_scores
union all by name select 'market_data' as kind, * from fundamentals
union all by name select 'economic_indicator' as kind, * from macro_readings
"""
