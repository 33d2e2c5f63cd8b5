"""DuckDB SQL equivalent of the ``periods`` module."""

from tickloom.plans.common_sql import CLOSES_CTE, recursive_ema_query

BEST_EMA_PERIODS = f"""
with {CLOSES_CTE}, errors as (
    select stock_symbol, period, count(*) as tick_count, avg(abs(closing_price - previous_ema)) as error,
        error <= min(error) over (partition by stock_symbol) + 1e-8 as is_least
    from ({recursive_ema_query("closes", "[2, 5, 9, 14, 26, 50]")})
    group by 1, 2 having count(*) > 1
)
select stock_symbol, tick_count, min(period) filter (is_least) as best_period,
    arg_min(error, period) filter (is_least) as best_error, min(error) filter (period = 14) as default_error
from errors group by all
"""
