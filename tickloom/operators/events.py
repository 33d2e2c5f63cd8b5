"""Validation, decoding, encoding and merging of market events."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import encode
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.functions.times import from_epoch_seconds, to_epoch_seconds
from tickloom.operators.documents import field, has_key, is_object, with_parsed_json
from tickloom.operators.frames import join_lookup, union_all
from tickloom.schemas import (
    EVENT_FIELDS,
    EVENTS,
    KIND_FIELDS,
    MACRO,
    NEWS,
    TAGGED_KINDS,
    TICK,
    column_names,
    feed_fields,
    field_type,
    field_types,
)

# Response messages returned to senders.
ACCEPTED = "Data received!"
NOT_AN_OBJECT = "Invalid data: not a JSON object"
MISSING_TIMESTAMP = "Invalid data: missing timestamp"
BAD_SYMBOL = "Invalid data: missing or invalid stock_symbol"
UNKNOWN_KIND = "Invalid data: unknown data_type"
MISSING_TICK_FIELD = "Invalid data: missing {field}"
MISSING_FIELD = "Invalid data: missing {field} for {kind}"
UNUSABLE_FIELD = "Unusable data: bad {field}"

_ENVELOPE_FIELDS = ("timestamp", "data_type", "stock_symbol")
# The numeric field required to generate signals from each event kind.
SIGNAL_INPUTS = {TICK: "closing_price", NEWS: "sentiment_score"}


def event_kind(is_tagged: Column, tag: Column) -> Column:
    """Derive the event kind from the ``data_type`` tag: tick if the key is absent, null if its value is unknown."""
    return F.when(~is_tagged, TICK).when(tag.isin(*TAGGED_KINDS), tag)


def _typed_columns(fields: Sequence[str]) -> list[Column]:
    """Return the event time and the given fields of a parsed event. Values of the wrong type become null."""
    ts = from_epoch_seconds(field("timestamp")).alias("ts")
    return [ts, *(field(name).alias(name) for name in fields)]


def _missing_field_error() -> Column:
    """Return the error message for the first key missing from an event of a known kind, or null if none is."""

    def first_missing_error(kind: str) -> Column:
        template = MISSING_TICK_FIELD if kind == TICK else MISSING_FIELD
        checks = [
            F.when(~has_key(name), template.format(field=name, kind=kind))
            for name in KIND_FIELDS[kind]
        ]
        return F.coalesce(*checks)

    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, first_missing_error(kind))
            for kind in KIND_FIELDS
        )
    )


def with_listing(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Add a ``listed`` flag: whether ``stock_symbol`` is in the listing table, which may contain duplicates."""
    listings = listed.select("stock_symbol", F.lit(True).alias("listed")).distinct()
    return join_lookup(rows, listings, "stock_symbol", "left").fillna(False, ["listed"])


def validate_events(
    requests: DataFrame,
    listed: DataFrame,
    fields: Sequence[str] = (),
    symbol_exempt_kinds: Collection[str] = (),
) -> DataFrame:
    """Validate the ``body`` of each request, in batch or streaming mode.

    Adds ``failed_check`` and ``error`` (the name and message of the first failing check, null if the event is
    accepted), ``kind``, ``stock_symbol``, ``ts`` and the typed ``fields``. Except for the symbol and the kind,
    the checks only require a key to be present, regardless of its value.
    """
    events = (
        with_parsed_json(
            requests, "body", field_types(*_ENVELOPE_FIELDS, *EVENT_FIELDS)
        )
        .withColumn("kind", event_kind(has_key("data_type"), field("data_type")))
        .withColumns(
            {"stock_symbol": field("stock_symbol"), "_missing": _missing_field_error()}
        )
        .transform(with_listing, listed)
    )
    is_exempt = F.coalesce(F.col("kind").isin(*symbol_exempt_kinds), F.lit(False))
    checks = {
        "not_object": (~is_object(), NOT_AN_OBJECT),
        "timestamp": (~has_key("timestamp"), MISSING_TIMESTAMP),
        "symbol": (~F.col("listed") & ~is_exempt, BAD_SYMBOL),
        "data_type": (F.col("kind").isNull(), UNKNOWN_KIND),
        "field": (F.col("_missing").isNotNull(), F.col("_missing")),
    }
    return events.select(
        *requests.columns,
        F.coalesce(
            *(F.when(failed, name) for name, (failed, _) in checks.items())
        ).alias("failed_check"),
        F.coalesce(
            *(F.when(failed, message) for failed, message in checks.values())
        ).alias("error"),
        "kind",
        "stock_symbol",
        *_typed_columns(fields),
    )


def split_by_error(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into accepted and rejected DataFrames."""
    return validated.where(F.col("error").isNull()), validated.where(
        F.col("error").isNotNull()
    )


def drop_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Set ``body`` to null where there is no ``error``, which makes validated rows much cheaper to cache."""
    return validated.withColumn(
        "body", F.when(F.col("error").isNotNull(), F.col("body"))
    )


def reject_unusable(
    events: DataFrame, required_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Set ``error`` on accepted events that lack a plausible timestamp or the finite value their kind requires."""
    errors = [
        F.col("error"),
        F.when(F.col("ts").isNull(), UNUSABLE_FIELD.format(field="timestamp")),
    ]
    for kind, name in (required_fields or {}).items():
        is_unusable = (F.col("kind") == kind) & finite_or_null(name).isNull()
        errors.append(F.when(is_unusable, UNUSABLE_FIELD.format(field=name)))
    return events.withColumn("error", F.coalesce(*errors))


def validate_signal_inputs(
    requests: DataFrame, listed: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Run ``validate_events`` for signal jobs, also requiring a closing price on ticks and a score on news."""
    return reject_unusable(
        validate_events(requests, listed, fields or list(SIGNAL_INPUTS.values())),
        SIGNAL_INPUTS,
    )


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each topic message's UTF-8 ``payload`` into typed columns, without failing on malformed messages.

    ``parsed`` flags payloads that are JSON objects, and ``is_tick`` flags objects with no ``data_type`` key.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    return with_parsed_json(
        messages, text, field_types(*_ENVELOPE_FIELDS, *fields)
    ).select(
        "seq",
        *keep,
        is_object().alias("parsed"),
        (is_object() & ~has_key("data_type")).alias("is_tick"),
        field("data_type").alias("data_type"),
        field("stock_symbol").alias("stock_symbol"),
        *_typed_columns(fields),
    )


def parse_topic_signal_inputs(messages: DataFrame) -> DataFrame:
    """Parse and validate topic messages; the counterpart of ``validate_signal_inputs``, which handles requests."""
    kind = event_kind(~F.col("is_tick"), F.col("data_type"))
    error = F.when(~F.col("parsed"), NOT_AN_OBJECT).when(
        F.col("stock_symbol").isNull(), BAD_SYMBOL
    )
    columns = {
        "kind": kind,
        "error": error.when(kind.isNull(), UNKNOWN_KIND),
        "body": F.col("payload").cast("string"),
    }
    events = parse_messages(
        messages, list(SIGNAL_INPUTS.values()), keep=["received_at", "payload"]
    )
    return reject_unusable(events.withColumns(columns).drop("payload"), SIGNAL_INPUTS)


def extract_price_records(messages: DataFrame, ticks_only: bool = True) -> DataFrame:
    """Return the topic records that have a symbol and a timestamp, with their closing price.

    With ``ticks_only=False``, records of every kind are kept, and a missing or non-finite price becomes null.
    """
    records = parse_messages(messages, ["closing_price"]).dropna(
        subset=["stock_symbol", "ts"]
    )
    if ticks_only:
        records = records.where(F.col("is_tick") & is_finite("closing_price"))
    return records.select(
        "seq",
        "stock_symbol",
        "ts",
        finite_or_null("closing_price").alias("closing_price"),
    )


def encode_feed(kind: str, feed: DataFrame) -> DataFrame:
    """Serialize a typed feed to JSON in ``message``, with a ``message_key`` that partitions it by series."""
    tag = [] if kind == TICK else [F.lit(kind).alias("data_type")]
    values = [
        finite_or_null(name).alias(name) if field_type(name) == "double" else name
        for name in feed_fields(kind)
    ]
    return feed.select(
        F.lit(kind).alias("kind"),
        "seq",
        "received_at",
        F.col("indicator_name" if kind == MACRO else "stock_symbol").alias(
            "message_key"
        ),
        encode(to_epoch_seconds("ts").alias("timestamp"), *tag, *values).alias(
            "message"
        ),
    )


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union typed feeds, keyed by kind, into one wide event table without validating or dropping rows."""
    merged = union_all(
        [feed.withColumn("kind", F.lit(kind)) for kind, feed in feeds.items()]
    )
    return merged.select(
        *(name for name in column_names(EVENTS) if name in merged.columns)
    )
