"""Test the JSON parser against strict parsing in Python. All inputs are synthetic, many intentionally malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, records, values
from tickloom.operators.documents import (
    field,
    has_key,
    is_mistyped,
    is_object,
    with_parsed_json,
)
from tickloom.operators.quality import profile_schema_drift
from tickloom.operators.records import validate_cache_writes
from tickloom.schemas import POSTS_SCHEMA

FIELD_TYPES = {"s": "string", "i": "bigint", "d": "double"}
JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "[]",
        "[1]",
        '{"d": 1, "d": 2}',
        '""',
        '"x"',
        '"404"',
        '"true"',
        '"[1]"',
        '"NaN"',
    ),
    *(
        '"null"',
        r'"é\n\"}"',
        '"ü😀"',
        "0",
        "-0",
        "5",
        "5.0",
        "1.50",
        "1e2",
        "-1.5E-3",
        "1e999",
        "0." + "1" * 60,
    ),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), "1" * 50, "[1,]"),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "0x1",
        "'x'",
        r'"\q"',
        '"a\tb"',
        "tru",
        "1 2",
        "",
    ),
]
JSON_TEXTS = [
    *(
        f'{{"{key}": {value}}}'
        for key in (*FIELD_TYPES, "other")
        for value in JSON_VALUES
    ),
    *(
        f'{{"{key}": {a}, "{key}": {b}}}'
        for key in FIELD_TYPES
        for a in ("1", '"x"', "null")
        for b in ("2", '"y"', "null")
    ),
    *(
        None,
        "",
        " ",
        "{}",
        " { } ",
        '\n{"d": 1}\r\n\t ',
        '{"D": 1}',
        r'{"\u0064": 1}',
        '{"x": {"d": 1}}',
        "null",
    ),
    *(
        '[{"d": 1}]',
        '{"d": 1} x',
        '{"d": 1}}',
        '{"d": 1}{"d": 2}',
        '{"d": 1},{"d": 2}',
        '{"d": 1},0]',
        '{"d": 1,}',
    ),
    *(
        '{"d": 1',
        "{d: 1}",
        '{"d": 1 /* c */}',
        '\N{BOM}{"d": 1}',
        '{"d": 1}\x0c',
        '{"d": 1}\x00',
        "{1: 2}",
        "{,}",
        "7",
    ),
    *(
        '{"_seal": "x", "d": 1}',
        '{"_seal": 1} {"d": 1}',
        '{"_malformed": "x", "d": 1}',
        '{"s": "%s"}' % ("é" * 30_000),
    ),
]


def parse_strict_object(text, **hooks):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant, **hooks)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def coerce_value(value, dtype):
    if dtype == "string":
        return value if isinstance(value, str) else None
    if dtype == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return float(value) if type(value) in (int, float) else None


def generate_mutations(text, count):
    rng = random.Random(0)
    for _ in range(count):
        index = rng.randrange(len(text))
        yield text[:index] + rng.choice(["", *'{}[]",:\\ -.e07']) + text[
            index + rng.randrange(3) :
        ]


def make_posts(spark, texts):
    return make_dataframe(
        spark,
        POSTS_SCHEMA,
        ({"seq": seq, "body": text} for seq, text in enumerate(texts)),
    )


def test_parsing_matches_a_strict_parser(spark):
    texts = [
        *JSON_TEXTS,
        *generate_mutations(
            '{"s": "a\\"b", "i": -12, "x": [1, {"d": null}], "d": 3.25e1}', 3000
        ),
    ]
    field_checks = [
        F.struct(field(key), has_key(key), is_mistyped(key)).alias(key)
        for key in FIELD_TYPES
    ]
    parsed_df = with_parsed_json(make_posts(spark, texts), "body", FIELD_TYPES).select(
        "body", is_object().alias("sound"), *field_checks
    )
    for row in parsed_df.collect():
        document = parse_strict_object(row.body)
        assert row.sound == (document is not None), row.body
        for key, dtype in FIELD_TYPES.items():
            raw = (document or {}).get(key)
            value, present, mistyped = row[key]
            assert value == coerce_value(raw, dtype), row.body
            assert bool(present) == (key in (document or {})), row.body
            assert mistyped == (raw is not None and value is None), row.body


def test_numeric_strings_are_opt_in(spark):
    accepted = {"1.5": 1.5, "-3": -3.0, "5.0": 5.0, "1e3": 1000.0, "NaN": float("nan")}
    rejected = ["", "1,5", "n/a", " 1", "1\n", "1d", "0x10", "nan", "Infinity"]
    posts_df = make_posts(
        spark, [json.dumps({"d": text}) for text in [*accepted, *rejected, True]]
    )
    parsed_df = with_parsed_json(
        posts_df, "body", FIELD_TYPES, numeric_strings=True
    ).withColumn("d", field("d"))
    numbers = values(parsed_df, "d", order="seq")
    assert numbers[: len(accepted)] == pytest.approx(
        list(accepted.values()), nan_ok=True
    )
    assert numbers[len(accepted) :] == [None] * (len(rejected) + 1)


def test_cache_writes_preserve_numeric_literals(spark):
    texts = [
        f'{{"ttl": [1, -2], "key": {value}, "note": "7: \\"8\\"", "value": {value}}}'
        for value in JSON_VALUES
    ]
    texts += [
        *JSON_TEXTS,
        *generate_mutations('{"key": -1.50, "x": "3\\\\", "value": 2E+3}', 2000),
    ]
    for row in records(validate_cache_writes(make_posts(spark, texts))):
        document = parse_strict_object(row["body"], parse_int=str, parse_float=str)
        if document is None:
            assert row["error"] == "Invalid data: not a JSON object", row
        elif not {"key", "value"} <= document.keys():
            assert row["error"] == "Invalid data: missing key or value", row
        elif isinstance(document["key"], str) and isinstance(document["value"], str):
            assert (row["cache_key"], row["cache_value"], row["error"]) == (
                document["key"],
                document["value"],
                None,
            )
        else:
            assert row["error"] is not None, row


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    drift_df = profile_schema_drift(
        make_posts(
            spark,
            ['{"a": 1, "a": "x", "data_type": ["order_book"]}', "{}", '{"b": 1} x'],
        )
    )
    assert values(drift_df, "kind", "field_name", "json_type", "request_count") == [
        ("unknown", "a", "string", 1),
        ("unknown", "data_type", "array", 1),
    ]
