"""Generate a small synthetic test archive with frequent edge cases.

The data is skewed: one symbol has over a third of the rows and one tick is resent many times. Timestamps are coarse,
so ties, window boundaries and exact thresholds are common. Rows can be late, early, duplicated or missing any value.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import UTC, datetime

from tests.support import at
from tickloom.schemas import FEED_TABLES, TICK

SYMBOL_WEIGHTS = {
    "HOT": 12,
    "TWIN": 5,
    "OWN": 5,
    "PEG": 4,
    "WILD": 4,
    "hot": 0.3,
    "HOT ": 0.3,
    "ÖL": 0.3,
    "": 0.3,
}
_LISTED_SYMBOLS = ["HOT", "HOT", "TWIN", "OWN", "PEG", "WILD", "ÖL", "IDLE"]
# Three hours across midnight, and half an hour on the day after.
_EVENT_SECONDS = [*range(81_000, 91_800, 30), *range(200_100, 201_900, 30)]
_LAST_ARRIVAL = 204_600
_DELAY_WEIGHTS = {
    0: 70,
    30: 10,
    120: 4,
    -120: 3,
    120.000001: 2,
    -120.000001: 2,
    0.000001: 3,
    3600: 2,
    115_200: 2,
    -7200: 1,
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_JSON_VALUES = [
    None,
    "n/a",
    "",
    "12.5",
    "NaN",
    404,
    5.7,
    True,
    [1.5],
    {"timestamp": 1},
]
# Intentionally invalid request bodies.
_INVALID_JSON_BODIES = [
    None,
    "",
    "null",
    "17",
    '[{"timestamp": 1}]',
    "{'timestamp': 1}",
    '{"timestamp": 1',
    '{"key": 1} x',
]


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        common_returns, independent_returns = (
            [self.random.gauss(0, 0.004) for _ in _EVENT_SECONDS] for _ in range(2)
        )
        self.common, self.own = (
            [sum(returns[: i + 1]) for i in range(len(returns))]
            for returns in (common_returns, independent_returns)
        )

    def pick(self, weights: dict):
        return self.random.choices(list(weights), list(weights.values()))[0]

    def sometimes(self, value, replacements: list, probability: float = 0.03):
        return (
            self.random.choice(replacements)
            if self.random.random() < probability
            else value
        )

    def price(self, symbol: str, step: int) -> float:
        level = {
            "PEG": 0,
            "OWN": self.own[step],
            "WILD": self.random.gauss(0, 0.05),
        }.get(symbol, self.common[step])
        noise = 0 if symbol == "PEG" else self.random.gauss(0, 0.001)
        return round(100.1 * math.exp(level + noise), 1)

    def feed(
        self,
        size: int,
        make_fields: Callable[[str, int], dict],
        duplicate_mode: str = "copy",
    ) -> list[dict]:
        rows = []
        for _ in range(size):
            symbol = self.pick(SYMBOL_WEIGHTS)
            step = self.random.randrange(len(_EVENT_SECONDS))
            row = {
                "received_at": at(
                    min(_EVENT_SECONDS[step] + self.pick(_DELAY_WEIGHTS), _LAST_ARRIVAL)
                ),
                "stock_symbol": self.sometimes(symbol, [None], 0.01),
                "ts": self.sometimes(
                    at(_EVENT_SECONDS[step]),
                    [None, datetime(1970, 1, 1, tzinfo=UTC)],
                    0.01,
                ),
            }
            for name, value in make_fields(symbol, step).items():
                edge_cases = {
                    float: _EDGE_CASE_NUMBERS,
                    int: [None, 0, -5, 3_000_000_000],
                    str: [None, "", f"{value} "],
                }
                row[name] = self.sometimes(value, edge_cases[type(value)])
            rows.append(row)
        if duplicate_mode == "resend":
            rows += self.random.choices(rows, k=size // 30) + [rows[0]] * (size // 10)
        rows = [
            {**row, "seq": 10**12 + 7 * n}
            for n, row in enumerate(sorted(rows, key=lambda r: r["received_at"]))
        ]
        return rows + (
            self.random.choices(rows, k=size // 20) + [rows[5]] * 40
            if duplicate_mode == "copy"
            else []
        )

    def tick(self, symbol: str, step: int) -> dict:
        opening = self.price(symbol, step)
        close = self.price(symbol, step)
        reported_close = (
            close
            if symbol != "OWN"
            else self.sometimes(close, [close * 10, close * 1.5], 0.02)
        )
        high = max(opening, close)
        low = min(opening, close)
        volume = self.random.randint(1, 900)
        return {
            "opening_price": opening,
            "closing_price": reported_close,
            "high": high,
            "low": low,
            "volume": volume,
        }

    def order(self, symbol: str, step: int) -> dict:
        side = self.pick({"buy": 12, "sell": 5, "BUY": 1})
        quantity = self.random.randint(1, 100)
        return {
            "order_type": side,
            "price": self.price(symbol, step),
            "quantity": quantity,
        }

    def news(self, symbol: str, step: int) -> dict:
        return {
            "sentiment_score": self.random.randint(-8, 8) / 10,
            "sentiment_magnitude": self.random.random(),
        }

    def valuation(self, symbol: str, step: int) -> dict:
        return {
            "market_cap": self.pick({1e9: 4, 2e9: 1}),
            "pe_ratio": self.pick({12.5: 9, -3.0: 1}),
        }

    def reading(self, symbol: str, step: int) -> dict:
        return {
            "indicator_name": self.random.choice(["Growth", "Prices"]),
            "value": self.random.randint(-50, 50) / 10,
        }

    def signal(self, symbol: str, step: int) -> dict:
        action = self.pick({"BUY": 4, "SELL": 3, "HOLD": 6, "buy": 1})
        return {
            "stock": symbol,
            "action": action,
            "reason": self.random.choice(["calm", "Calm", 'a "b"\nç']),
        }

    def record(self, symbol: str, step: int) -> dict:
        moving_avg_key = self.pick({"moving_avg": 9, "moving_average": 1})
        indicators = {
            moving_avg_key: 100.0,
            "ema": self.price("WILD", step),
            "rsi": 10.0 * self.random.randint(1, 9),
        }
        return {
            **self.tick(symbol, step),
            **indicators,
            **self.sometimes({}, [self.news(symbol, step)], 0.5),
        }

    def cache_write(self, symbol: str, step: int) -> dict:
        return {
            "key": self.sometimes(symbol, [3, "3", f"rare:{step}"], 0.3),
            "value": self.price(symbol, step),
        }

    def post(self, row: dict, data_type: str = TICK) -> dict:
        """Serialize the row as a JSON request, occasionally injecting invalid data."""
        fields = {
            name: value
            for name, value in row.items()
            if name not in ("seq", "received_at", "ts")
        }
        fields["timestamp"] = self.sometimes(
            row["ts"] and row["ts"].timestamp(), [-1, 1.7e12], 0.01
        )
        if data_type != TICK:
            fields["data_type"] = self.sometimes(data_type, ["tick", "weather"])
        fields |= {
            name: None
            for name, v in fields.items()
            if isinstance(v, float) and not math.isfinite(v)
        }
        fields = {
            name: self.sometimes(value, _EDGE_CASE_JSON_VALUES, 0.01)
            for name, value in fields.items()
            if self.random.random() > 0.01
        }
        body = self.sometimes(
            json.dumps(fields, indent=self.random.choice([None, 1])),
            _INVALID_JSON_BODIES,
        )
        payload = self.sometimes(
            body and body.encode(), [b'{"stock_symbol": "\xff", "timestamp": 1}'], 0.01
        )
        sender = self.random.choice(["north", "south", None])
        return {
            "received_at": row["received_at"],
            "sender": sender,
            "body": body,
            "payload": payload or None,
        }


def _make_late_duplicate(row: dict) -> dict:
    return {**row, "seq": 2 * row["seq"], "received_at": at(_LAST_ARRIVAL + 6 * 86_400)}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for every table, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    tables = {
        "ticks": generator.feed(1800, generator.tick, "resend"),
        "book_orders": generator.feed(700, generator.order),
        "news_scores": generator.feed(400, generator.news),
        "fundamentals": generator.feed(400, generator.valuation),
        "macro_readings": generator.feed(60, generator.reading),
        "signal_posts": generator.feed(600, generator.signal, "resend"),
    }
    events = [
        generator.post(row, data_type)
        for data_type, name in FEED_TABLES.items()
        for row in tables[name][::2]
    ]
    posts = {
        "feed_requests": events,
        "topic_messages": events,
        "indicator_posts": map(
            generator.post, generator.feed(400, generator.record, "resend")
        ),
        "cache_writes": map(
            generator.post, generator.feed(700, generator.cache_write, "resend")
        ),
    }
    for name, rows in posts.items():
        tables[name] = [
            {**row, "seq": n}
            for n, row in enumerate(sorted(rows, key=lambda row: row["received_at"]))
        ]
    tables["listed_symbols"] = [{"stock_symbol": symbol} for symbol in _LISTED_SYMBOLS]
    tables["subscriber_sessions"] = [
        {
            "session_id": n,
            "connected_at": at(start),
            "disconnected_at": None if duration is None else at(start + duration),
        }
        for n, (start, duration) in enumerate(
            zip(generator.random.choices(_EVENT_SECONDS, k=12), [0, 30, 4000, None] * 3)
        )
    ]
    for rows in tables.values():
        generator.random.shuffle(rows)
    tables["tick_history"] = [
        _make_late_duplicate(row) if row["seq"] % 5 == 0 else row
        for row in tables["ticks"]
    ]
    return tables
