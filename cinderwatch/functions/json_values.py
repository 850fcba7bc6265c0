"""Helpers for parsing loosely typed JSON with VARIANT.

`from_json` returns null for a missing key, an explicit null and a value of the wrong type.
Messages and model responses treat these cases differently, and VARIANT distinguishes them: a
missing key is SQL null, while an explicit null is a VARIANT value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, to_column

# Matches a signed decimal with an optional exponent, or nan, inf or infinity. Allows surrounding whitespace.
_NUMERIC_TEXT_PATTERN = (
    r"(?iU)^\s*+(?:[+-](?=nan))?"
    r"([+-]?(?:(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:e[+-]?[0-9]++)?|infinity|inf)|nan)\s*+\z"
)


def parse_strict(text: ColumnOrName) -> Column:
    """Parse `text` to a VARIANT if it contains exactly one JSON value; otherwise return null.

    Spark stops parsing after the first value and would accept `{}{}`. To reject trailing content,
    the text is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the
    second element only if nothing else follows the value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), to_column(text), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    elements = F.try_parse_json(wrapped).try_cast("array<variant>")
    return F.get(elements, F.when(F.get(elements, 1).try_cast("long") == sentinel, 0))


def field(document: ColumnOrName, key: str) -> Column:
    """Extract a top-level field, or SQL null if the key is missing or `document` is not an object."""
    return F.try_variant_get(document, f"$['{key}']", "variant")


def object_members(document: ColumnOrName) -> Column:
    """Cast a JSON object to a map from key to VARIANT; return null for any other value."""
    return to_column(document).try_cast("map<string,variant>")


def array_elements(document: ColumnOrName) -> Column:
    """Cast a JSON array to an array of VARIANTs; return null for any other value."""
    return to_column(document).try_cast("array<variant>")


def is_object(document: ColumnOrName) -> Column:
    # Only objects can be cast to a struct, and casting to a single unused field avoids copying data.
    return to_column(document).try_cast("struct<_:variant>").isNotNull()


def is_string(value: ColumnOrName) -> Column:
    return F.schema_of_variant(value) == "STRING"


def type_name(value: ColumnOrName) -> Column:
    """Return the JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`. SQL null stays null."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            variant_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"),
            F.lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def string_value(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    return F.when(is_string(value), value.cast("string"))


def to_number(value: Column) -> Column:
    """Coerce a number, boolean (1 or 0) or numeric string to a double; return null for any other value."""
    parsed_number = F.regexp_extract(
        value.cast("string"), _NUMERIC_TEXT_PATTERN, 1
    ).try_cast("double")
    return F.when(is_string(value), parsed_number).otherwise(value.try_cast("double"))


def number_field(document: ColumnOrName, key: str, default: float) -> Column:
    value = field(document, key)
    return F.when(value.isNull(), default).otherwise(to_number(value))


def text_field(
    document: ColumnOrName, raw_json: ColumnOrName, key: str, default: Column | str
) -> Column:
    """Extract a field as a string, or return `default` if the key is missing.

    Strings are unchanged, JSON null becomes SQL null, and other values become their JSON text. The
    last case reparses `raw_json`, the source text of `document`, because VARIANT would turn 7.0 into 7.
    """
    value = field(document, key)
    return (
        F.when(value.isNull(), F.lit(default))
        .when(is_string(value), value.cast("string"))
        .otherwise(F.from_json(raw_json, f"`{key}` string")[key])
    )


def is_truthy(value: Column) -> Column:
    """Return false for a missing value, null, false, zero, `""`, `[]` and `{}`, and true otherwise."""
    is_falsy = F.to_json(value).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )
    return F.coalesce(~is_falsy, F.lit(False))


def to_json_object(**values: ColumnOrName) -> Column:
    """Serialise the keyword arguments as a JSON object, keeping null fields."""
    record = F.struct(*(to_column(value).alias(key) for key, value in values.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})
