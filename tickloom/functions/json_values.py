"""Column expressions for JSON strings and for JSON values stored as ``variant``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName

# Preserve null fields and microsecond precision so that rows round-trip unchanged.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Wide enough for any bigint plus a fractional part.
EXACT_DECIMAL_TYPE = "decimal(38, 18)"

# Maps the three-letter prefix of a variant's Spark type to its JSON type.
_JSON_TYPES = "VOI:null,BOO:boolean,BIG:number,DEC:number,DOU:number,STR:string,ARR:array,OBJ:object"
_NUMERIC_STRING_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_TOKEN}|[^"\d-]++)*+)({_NUMBER_TOKEN})(?!\s*+:)'


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return F.try_element_at(
        F.str_to_map(F.lit(_JSON_TYPES)), F.left(F.schema_of_variant(value), F.lit(3))
    )


def matches_json_type(
    value: Column, spark_type: Column, numeric_strings: bool = False
) -> Column:
    """Check a variant's JSON type against 'string', 'bigint' or 'double'. Returns null for other Spark types.

    A bigint must be an integer literal that fits in 64 bits. With ``numeric_strings``, decimal strings and
    'NaN' are accepted as doubles, and a bigint may use any notation for a whole number, such as 5.0 or "5e0".
    """
    variant_type = F.schema_of_variant(value)
    is_number = json_type(value) == "number"
    is_bigint = variant_type == "BIGINT"
    if numeric_strings:
        is_number |= (variant_type == "STRING") & value.cast("string").rlike(
            _NUMERIC_STRING_PATTERN
        )
        decimal_value = value.try_cast(EXACT_DECIMAL_TYPE)
        # The decimal cast keeps large numbers exact; the double cast detects fractions below the decimal's scale.
        fits_bigint = (decimal_value.try_cast("bigint") == decimal_value) & (
            value.try_cast("double") % 1 == 0
        )
        is_bigint = is_number & fits_bigint.eqNullSafe(True)
    return (
        F.when(spark_type == "string", variant_type == "STRING")
        .when(spark_type == "bigint", is_bigint)
        .when(spark_type == "double", is_number)
    )


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote the numbers in a JSON string so that parsing preserves their notation (1.50, 1e3).

    Malformed JSON stays malformed: only well-formed numbers in value positions are quoted.
    """
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def encode(*fields: ColumnOrName) -> Column:
    """Serialize the given columns as a single-line JSON object."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)
