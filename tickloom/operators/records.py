"""Validation of payloads posted to downstream stages: indicator records, signals and cache writes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import encode, quote_numbers
from tickloom.functions.times import from_epoch_seconds
from tickloom.operators.documents import (
    field,
    has_key,
    is_mistyped,
    is_object,
    with_parsed_json,
)
from tickloom.operators.events import NOT_AN_OBJECT
from tickloom.schemas import (
    KIND_FIELDS,
    MACRO,
    NEWS,
    ORDER,
    TICK,
    VALUATION,
    field_types,
)

# Indicator record fields, in the order in which validation errors are reported.
REQUIRED_FIELDS = (
    "stock_symbol",
    *KIND_FIELDS[TICK],
    "timestamp",
    "moving_avg",
    "ema",
    "rsi",
)
OPTIONAL_FIELDS = (
    *KIND_FIELDS[VALUATION],
    *KIND_FIELDS[ORDER],
    *KIND_FIELDS[NEWS],
    *KIND_FIELDS[MACRO],
)
RECORD_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

SIGNAL_FIELDS = ("stock", "action", "reason", "ts")
WIRE_SIGNAL_FIELDS = {
    "stock": "string",
    "action": "string",
    "reason": "string",
    "timestamp": "double",
}

# Error messages for rejected cache writes.
MISSING_KEY_OR_VALUE = "Invalid data: missing key or value"
MISTYPED_KEY_OR_VALUE = "Invalid data: key and value must be strings or numbers"


def validate_indicator_records(requests: DataFrame) -> DataFrame:
    """Parse each request ``body`` into typed fields and report those that are missing or mistyped.

    Numbers may be decimal strings or 'NaN', counts must be integers that fit in 64 bits, and an absent ``moving_avg``
    falls back to ``moving_average``. Adds ``valid``, ``missing_fields``, ``mistyped_fields`` and the parsed fields.
    """

    def apply_with_fallback(name: str, build_expr: Callable[[str], Column]) -> Column:
        if name == "moving_avg":
            return F.when(has_key(name), build_expr(name)).otherwise(
                build_expr("moving_average")
            )
        return build_expr(name)

    def is_missing(name: str) -> Column:
        return F.col(name).isNull() & ~apply_with_fallback(name, is_mistyped)

    error_cols = {
        "missing_fields": F.concat_ws(
            ",", *(F.when(is_missing(c), c) for c in REQUIRED_FIELDS)
        ),
        "mistyped_fields": F.concat_ws(
            ",",
            *(F.when(apply_with_fallback(c, is_mistyped), c) for c in RECORD_FIELDS)
        ),
    }
    return (
        with_parsed_json(
            requests,
            "body",
            field_types(*RECORD_FIELDS, "moving_average"),
            numeric_strings=True,
        )
        .withColumns({c: apply_with_fallback(c, field) for c in RECORD_FIELDS})
        .withColumns(error_cols)
        .withColumn(
            "valid", (F.col("missing_fields") == "") & (F.col("mistyped_fields") == "")
        )
        .select(*requests.columns, "valid", *error_cols, *RECORD_FIELDS)
    )


def filter_valid_signals(signals: DataFrame) -> DataFrame:
    """Return signals with all four fields set. Any string is accepted as an action or a reason."""
    for name in SIGNAL_FIELDS:
        signals = signals.where(F.col(name).isNotNull())
    return signals


def filter_invalid_signals(signals: DataFrame) -> DataFrame:
    """Return signals with null required fields, listing those fields in ``missing_fields``."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in SIGNAL_FIELDS)
    )
    return signals.withColumn("missing_fields", missing_fields).where(
        F.col("missing_fields") != ""
    )


def serialize_signal() -> Column:
    """Serialize a signal as JSON for the notification and aggregator stages. ``timestamp`` is in epoch seconds."""
    return encode(*WIRE_SIGNAL_FIELDS)


def parse_signal_time() -> Column:
    """Convert a wire signal's ``timestamp`` from epoch seconds, returning null if it is not a plausible time."""
    return from_epoch_seconds(F.col("timestamp"))


def validate_wire_signals(requests: DataFrame) -> DataFrame:
    """Parse and validate the signal in each request ``body``. Adds ``valid``, ``bad_fields`` and the parsed fields.

    Text fields accept any string, and ``timestamp`` accepts a number or a decimal string. Absent, null or mistyped
    fields become null and are listed in ``bad_fields``. If the body is not a standard JSON object, all fields are
    treated as absent. Supports batch and streaming input.
    """
    values = {name: field(name) for name in WIRE_SIGNAL_FIELDS}
    values["timestamp"] = F.nanvl(values["timestamp"], F.lit(None))
    bad_fields = F.concat_ws(
        ",", *(F.when(value.isNull(), name) for name, value in values.items())
    )
    new_cols = {"valid": bad_fields == "", "bad_fields": bad_fields, **values}
    parsed = with_parsed_json(
        requests, "body", WIRE_SIGNAL_FIELDS, numeric_strings=True
    )
    return parsed.withColumns(new_cols).select(
        *requests.drop(*new_cols).columns, *new_cols
    )


def validate_cache_writes(requests: DataFrame) -> DataFrame:
    """Parse ``cache_key`` and ``cache_value`` from each request ``body``, reporting failures in ``error``.

    Numbers are read as their literal text, so 3 and "3" are the same key and 1.50 keeps its trailing zero.
    """
    error = (
        F.when(~is_object(), NOT_AN_OBJECT)
        .when(~has_key("key") | ~has_key("value"), MISSING_KEY_OR_VALUE)
        .when(
            F.col("cache_key").isNull() | F.col("cache_value").isNull(),
            MISTYPED_KEY_OR_VALUE,
        )
    )
    return (
        with_parsed_json(
            requests, quote_numbers("body"), {"key": "string", "value": "string"}
        )
        .withColumns({"cache_key": field("key"), "cache_value": field("value")})
        .select(*requests.columns, "cache_key", "cache_value", error.alias("error"))
    )


def last_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each cache key, by arrival order."""
    last_value = F.max_by("cache_value", "seq").alias("cache_value")
    return writes.groupBy("cache_key").agg(last_value, F.max("seq").alias("seq"))
