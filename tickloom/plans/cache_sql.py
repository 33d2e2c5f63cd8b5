"""DuckDB reference queries for ``cache``. They assume that JSON numbers are serialized in their shortest form."""

from tickloom.plans.common_sql import documents_query, json_text

CACHE_UPSERT = f"""
select doc ->> 'key' as cache_key, arg_max(doc ->> 'value', seq) as cache_value, max(seq) as seq
from ({documents_query("cache_writes")})
where json_type(doc, '$.key') in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    and json_type(doc, '$.value') in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
group by all
"""

HOT_CACHE_KEYS = f"""
select {json_text("key")} as cache_key, count(*) as write_estimate
from ({documents_query("cache_writes")})
where cache_key is not null
group by 1
qualify write_estimate * 500 >= sum(write_estimate) over ()
"""
