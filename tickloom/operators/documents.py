"""Strict, typed parsing of posted JSON objects.

Spark's typed parser is fast but cannot distinguish a missing key from a mistyped value, or 404 from "404". It is
used as the fast path, and only the few documents with an ambiguous result are parsed again as variants.

Both parsers stop after the first value and ignore trailing content. To detect it, a sentinel (the hash of the text)
is appended to the input. A parser reaches the sentinel only if there is no trailing content before it.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.json_values import EXACT_DECIMAL_TYPE, matches_json_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def is_object() -> Column:
    """Return whether the parsed text is a standard JSON object."""
    return F.col("_keys").isNotNull()


def field(name: str) -> Column:
    """Return a top-level value of the parsed document, or null if it is missing, null or of the wrong type."""
    return F.col(f"_field_{name}")


def has_key(name: str) -> Column:
    """Return whether the parsed document has the top-level key, regardless of its value."""
    return F.expr(f"_field_{name} is not null or array_contains(_keys, '{name}')")


def is_mistyped(name: str) -> Column:
    """Return whether a key of the parsed document holds a non-null value of the wrong type."""
    return F.expr(f"array_contains(_mistyped, '{name}') is true")


def with_members(rows: DataFrame, text: ColumnOrName, name: str) -> DataFrame:
    """Add the text's top-level members as a map of variants, or null if it is not a single RFC 8259 object.

    Enables ``spark.sql.variant.allowDuplicateKeys`` so that a duplicate key resolves to its last value. Spark
    reads that setting at execution time, so it must stay enabled for the rest of the session.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    parsed_pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    has_sentinel = F.try_variant_get(name, "$[1]", "bigint") == sentinel
    members = F.when(
        has_sentinel, F.try_variant_get(name, "$[0]", "map<string, variant>")
    )
    return rows.withColumn(name, parsed_pair).withColumn(name, members)


def with_parsed_json(
    rows: DataFrame,
    text: ColumnOrName,
    types: Mapping[str, str],
    numeric_strings: bool = False,
) -> DataFrame:
    """Parse JSON text for use with ``is_object``, ``field``, ``has_key`` and ``is_mistyped``.

    ``types`` maps each key to extract to its type: 'string', 'bigint' or 'double'. With ``numeric_strings``, a double
    also accepts a decimal string or 'NaN', and a bigint accepts any integral number or decimal string. Keys must
    match exactly, and only standard JSON is accepted: no single quotes, unquoted NaN or trailing text.
    """
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
    fast_parsed = F.col("_quick")
    needs_reparse = F.col("_doubted")
    members = F.col("_members")
    is_well_formed = fast_parsed["_malformed"].isNull() & fast_parsed[
        "_seal"
    ].eqNullSafe(F.xxhash64("_text"))
    coercion_checks = [
        _may_be_coerced_string(f"_quick.{name}")
        for name, dtype in types.items()
        if dtype == "string"
    ]
    expected_types = F.str_to_map(
        F.lit(",".join(f"{name}:{dtype}" for name, dtype in types.items()))
    )

    def has_expected_type(key: Column, value: Column) -> Column:
        return matches_json_type(
            value, F.try_element_at(expected_types, key), numeric_strings
        )

    exact_schema_ddl = (
        schema_ddl.replace("` bigint", f"` {EXACT_DECIMAL_TYPE}")
        if numeric_strings
        else schema_ddl
    )
    valid_values = F.to_variant_object(
        F.map_filter(members, has_expected_type)
    ).try_cast(f"struct<{exact_schema_ddl}>")
    valid_values = valid_values.try_cast(f"struct<{schema_ddl}>")
    mistyped = F.map_filter(
        members,
        lambda key, value: ~has_expected_type(key, value) & ~F.is_variant_null(value),
    )
    empty_array = F.array().cast("array<string>")
    # On the fast path, a present key parses as null only if it holds a literal null, so most rows need no key list.
    keys = F.when(needs_reparse, F.map_keys(members)).when(
        F.col("_text").contains("null"), F.json_object_keys("_text")
    )
    document_columns = {
        "_values": F.when(needs_reparse, valid_values).otherwise(
            fast_parsed.dropFields("_seal", "_malformed")
        ),
        "_keys": keys.otherwise(empty_array),
        "_mistyped": F.when(needs_reparse, F.map_keys(mistyped)).otherwise(empty_array),
    }
    fields_sql = ", ".join(f"_values.{name} as _field_{name}" for name in types)
    return (
        rows.withColumn("_text", to_column(text))
        .withColumn(
            "_quick",
            F.from_json(
                _append_sentinel(),
                f"{schema_ddl}, _seal bigint, _malformed string",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("_doubted", reduce(or_, coercion_checks, ~is_well_formed))
        .transform(with_members, F.when(needs_reparse, F.col("_text")), "_members")
        .withColumns(document_columns)
        .select(
            *rows.columns,
            F.expr(f"array(struct({fields_sql}, _keys, _mistyped))").alias("_document"),
        )
        # The generator blocks predicate pushdown, so filters do not reparse the text for each condition.
        .select(*rows.columns, F.inline_outer("_document"))
    )


def _append_sentinel() -> Column:
    """Return the text with the sentinel inserted as a ``_seal`` member before the closing brace."""
    text = F.col("_text")
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.regexp_substr(text, F.lit(r"(?s)\A.*\}(?=[ \t\r\n]*\z)"))
    )
    unclosed = F.substring(trimmed.cast("binary"), 1, F.octet_length(trimmed) - 1).cast(
        "string"
    )
    return F.concat(
        unclosed, F.lit(',"_seal":'), F.xxhash64(text).cast("string"), F.lit("}")
    )


def _may_be_coerced_string(name: str) -> Column:
    """Return whether the typed parser may have coerced this string from a number, boolean, array or object."""
    return F.expr(
        f"{name} < 'A' or left({name}, 1) in ('[', '{{') or {name} in ('true', 'false')"
    )
