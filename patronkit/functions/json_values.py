"""Strict, type-aware parsing of unvalidated JSON text.

Field values are kept as variants, so `false` and "false" or 7 and "7" stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    crc32,
    get,
    get_json_object,
    lit,
    regexp_substr,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    when,
)

from patronkit.functions.values import (
    ColumnOrName,
    as_column,
    null_if_empty,
    parse_leading_integer,
)

JSON_OBJECT_TYPE = "map<string,variant>"

# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Falsy JSON values, as serialized by Spark.
_FALSY_VALUES = ("null", "false", '""', "0", "0.0", "-0.0")


def to_lossless_json(value: ColumnOrName) -> Column:
    """Serialize a struct or array to JSON, preserving nulls and microsecond precision."""
    return to_json(value, LOSSLESS_JSON_OPTIONS)


def parse_json_object(text: ColumnOrName, spark: SparkSession | None = None) -> Column:
    """Parse a JSON object into a map of top-level fields; null for malformed or non-object JSON.

    Spark stops parsing after the first value and would accept two concatenated records. To detect
    trailing content, the text is parsed in a two-element array with a checksum as the sentinel.

    For duplicate keys, the last value wins. Spark only offers this as a session setting, so this
    function enables it on `spark`, which defaults to the active session.
    """
    (spark or SparkSession.active()).conf.set(
        "spark.sql.variant.allowDuplicateKeys", "true"
    )
    text = as_column(text)
    checksum = crc32(text)
    pair_text = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))

    def extract_fields(pair: Column) -> Column:
        is_fully_parsed = (size(pair) == 2) & (
            get(pair, 1).try_cast("long") == checksum
        )
        return when(is_fully_parsed, get(pair, 0).try_cast(JSON_OBJECT_TYPE))

    parsed_once = array(try_parse_json(pair_text).try_cast("array<variant>"))
    return transform(parsed_once, extract_fields)[0]


def json_string(value: Column) -> Column:
    """Return the value as text if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_is_truthy(value: Column) -> Column:
    """Check that a value exists and is not null, false, zero or ''. "0", {} and [] are truthy."""
    return coalesce(~to_json(value).isin(*_FALSY_VALUES), lit(False))


def json_leading_integer(value: Column) -> Column:
    """Return the leading integer of a JSON number or string, or null for any other value."""
    value_type = schema_of_variant(value)
    return when(
        value_type == "STRING", parse_leading_integer(value.cast("string"))
    ).when(value_type != "BOOLEAN", value.try_cast("long"))


def json_identifier(fields: Column, text: ColumnOrName, name: str) -> Column:
    """Return field `name` as text if it is a non-empty string or an integer, otherwise null.

    The variant type does not distinguish 12.0 from an integer that overflows 64 bits, so such
    numbers are checked against their literal in the original `text`.
    """
    value = fields[name]
    value_type = schema_of_variant(value)
    raw_value = get_json_object(text, f"$.{name}")
    return when(
        value_type.isin("STRING", "BIGINT"), null_if_empty(value.cast("string"))
    ).when(
        value_type.rlike("^(DECIMAL|DOUBLE)"),
        regexp_substr(raw_value, lit("^-?[0-9]+$")),
    )
