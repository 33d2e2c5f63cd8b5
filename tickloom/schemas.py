"""Market event kinds, their fields, and the archive table schemas."""

TICK = "tick"
ORDER = "order_book"
NEWS = "news_sentiment"
VALUATION = "market_data"
MACRO = "economic_indicator"

# Required fields for each event kind, in validation order.
KIND_FIELDS = {
    TICK: ("opening_price", "closing_price", "high", "low", "volume"),
    ORDER: ("order_type", "price", "quantity"),
    NEWS: ("sentiment_score", "sentiment_magnitude"),
    VALUATION: ("market_cap", "pe_ratio"),
    MACRO: ("indicator_name", "value"),
}
# Ticks are identified by the absence of a data_type key; all other kinds are identified by its value.
TAGGED_KINDS = (ORDER, NEWS, VALUATION, MACRO)
EVENT_FIELDS = tuple(field for fields in KIND_FIELDS.values() for field in fields)

TEXT_FIELDS = ("data_type", "stock_symbol", "order_type", "indicator_name")
INTEGER_FIELDS = ("volume", "quantity")

# Archive table name for each event kind.
FEED_TABLES = {
    TICK: "ticks",
    ORDER: "book_orders",
    NEWS: "news_scores",
    VALUATION: "fundamentals",
    MACRO: "macro_readings",
}

# Primary key of every bar table and windowed indicator table.
WINDOW_KEY = ["stock_symbol", "window_start"]

# Ingestion metadata that the receiver adds to every row. seq increases in arrival order.
ARRIVAL_SCHEMA = "seq bigint, received_at timestamp"
POSTS_SCHEMA = f"{ARRIVAL_SCHEMA}, body string"
REJECTS_SCHEMA = f"{POSTS_SCHEMA}, error string"
SIGNALS_SCHEMA = (
    f"{ARRIVAL_SCHEMA}, stock string, action string, reason string, ts timestamp"
)
INVALID_SIGNALS = f"{SIGNALS_SCHEMA}, missing_fields string"
WIRE_SIGNALS = (
    f"{ARRIVAL_SCHEMA}, stock string, action string, reason string, timestamp double"
)
BAD_WIRE_SIGNALS = f"{WIRE_SIGNALS}, body string, bad_fields string"
INDICATORS = (
    "window_start timestamp, window_end timestamp, stock_symbol string, "
    "moving_average double, rsi double, ema double"
)
WINDOW_SIGNALS = (
    "stock string, window_start timestamp, window_end timestamp, closing_price double, "
    "moving_average double, ema double, rsi double, sentiment_score double, action string, reason string"
)


def field_type(field: str) -> str:
    """Return the Spark type of an event or indicator record field."""
    if field in TEXT_FIELDS:
        return "string"
    return "bigint" if field in INTEGER_FIELDS else "double"


def field_types(*fields: str) -> dict[str, str]:
    """Map each field name to its Spark type."""
    return {field: field_type(field) for field in fields}


def build_schema_ddl(*fields: str) -> str:
    """Build a DDL schema string for the given fields."""
    return ", ".join(f"{field} {field_type(field)}" for field in fields)


def column_names(schema: str) -> list[str]:
    """Extract the column names from a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]


def feed_fields(kind: str) -> tuple[str, ...]:
    """Return a typed feed's fields, excluding ingestion metadata and event time. Macro readings have no symbol."""
    return KIND_FIELDS[kind] if kind == MACRO else ("stock_symbol", *KIND_FIELDS[kind])


EVENTS = f"kind string, {ARRIVAL_SCHEMA}, stock_symbol string, ts timestamp, {build_schema_ddl(*EVENT_FIELDS)}"

TABLES = {
    "feed_requests": f"{ARRIVAL_SCHEMA}, sender string, body string",
    "topic_messages": f"{ARRIVAL_SCHEMA}, payload binary",
    "indicator_posts": POSTS_SCHEMA,
    "cache_writes": POSTS_SCHEMA,
    **{
        name: f"{ARRIVAL_SCHEMA}, ts timestamp, {build_schema_ddl(*feed_fields(kind))}"
        for kind, name in FEED_TABLES.items()
    },
    "signal_posts": SIGNALS_SCHEMA,
    "listed_symbols": "stock_symbol string",
    "subscriber_sessions": "session_id bigint, connected_at timestamp, disconnected_at timestamp",
}
TABLES["tick_history"] = TABLES["ticks"]
TABLES["news_history"] = TABLES["news_scores"]
# These tables may contain exact duplicate rows, including seq. In all other tables, seq is unique.
TABLES_WITH_DUPLICATES = tuple(FEED_TABLES[kind] for kind in TAGGED_KINDS)
