"""Strict JSON parsing that enforces types and accepts only complete documents.

On its own, ``from_json`` coerces ``"symbol": 42`` to the string ``42``, rejects an entire array if one
element has the wrong type, and ignores anything after the first value. Each document is therefore
wrapped in an envelope that validates only if the input is exactly one value. Nearly all documents
match the declared schema on this fast path. The rest are parsed again with a marker prefixed to every
string literal, so each value can be read as a raw string without losing its JSON type.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from ticklake.functions.reuse import bind
from ticklake.schemas import FLAG, NUMBER, TEXT, schema

# Session config that allows duplicate keys in variants, as JSON does. The last value is kept.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_STRING_MARKER = "s"
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Matches string values that may have been coerced from an object, array, boolean or number.
_STRINGIFIED_VALUE_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    value = col(value) if isinstance(value, str) else value
    return try_validate_utf8(value.cast("string"))


def parse_json_object(text: Column, fields: StructType) -> Column:
    """Parse a JSON object into a struct of ``fields``, returning null for any other input.

    Fields may be string, double or boolean. Missing or mistyped fields are null; undeclared ones are ignored.
    """
    fast_path = bind(
        _parse_document(text, fields),
        lambda value: when(~_is_ambiguous(value, fields), value),
    )
    marked_struct = _parse_document(_mark_strings(text), _build_raw_schema(fields))
    return coalesce(
        fast_path,
        bind(
            marked_struct, lambda raw: when(raw.isNotNull(), _cast_fields(raw, fields))
        ),
    )


def parse_json_object_array(text: Column, fields: StructType) -> Column:
    """Parse a JSON array, reading elements as in ``parse_json_object``; return null for any other input.

    An element that is not an object becomes a struct with all fields null.
    """

    def parse_element(element: Column) -> Column:
        marked_struct = from_json(
            when(element.startswith("{"), element),
            _build_raw_schema(fields),
            _PARSER_OPTIONS,
        )
        return bind(marked_struct, lambda raw: _cast_fields(raw, fields))

    fast_path = bind(
        _parse_document(text, ArrayType(fields)),
        lambda values: when(
            ~exists(
                values, lambda value: value.isNull() | _is_ambiguous(value, fields)
            ),
            values,
        ),
    )
    return coalesce(
        fast_path,
        transform(_parse_document(_mark_strings(text), ArrayType(TEXT)), parse_element),
    )


def extract_undeclared_fields(text: Column, declared: Sequence[str]) -> Column:
    """Return a JSON object's fields that are not in ``declared`` as a map of variants, or null if there are none.

    Evaluate with ``ALLOW_DUPLICATE_KEYS_CONF`` set. A document is parsed only if a regex finds an undeclared key.
    """
    undeclared_key_pattern = rf'[{{,]\s*+"(?!(?:{"|".join(map(re.escape, declared))})")(?:[^"\\]++|\\.)*+"\s*+:'
    all_fields = from_json(
        when(text.rlike(undeclared_key_pattern), text), MapType(TEXT, VariantType())
    )
    undeclared_fields = map_filter(all_fields, lambda name, _: ~name.isin(*declared))
    return bind(
        undeclared_fields, lambda field_map: when(size(field_map) > 0, field_map)
    )


def json_field_types(text: Column) -> Column:
    """Return an array of (``field``, ``json_type``) for a JSON object's top-level fields, or null for other input.

    For duplicate keys, the last value is used.
    """

    def infer_field_types(field_map: Column) -> Column:
        keys = map_keys(field_map)
        has_duplicates = size(array_distinct(keys)) < size(keys)
        deduplicated_entries = F.filter(
            map_entries(field_map),
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        return transform(
            when(has_duplicates, deduplicated_entries).otherwise(
                map_entries(field_map)
            ),
            lambda entry: struct(
                _strip_marker(entry["key"]).alias("field"),
                _infer_json_type(entry["value"]).alias("json_type"),
            ),
        )

    return bind(
        _parse_document(_mark_strings(text), MapType(TEXT, TEXT)), infer_field_types
    )


def _parse_document(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed, mistyped or not exactly one value."""
    wrapped_json = concat(lit('{"values":['), text, lit('],"is_whole":true}'))
    parsed = from_json(
        wrapped_json,
        schema(values=ArrayType(data_type), is_whole=FLAG, flaw=TEXT),
        _PARSER_OPTIONS,
    )

    def extract_single_value(envelope: Column) -> Column:
        is_valid = (
            envelope["flaw"].isNull()
            & envelope["is_whole"]
            & (size(envelope["values"]) == 1)
        )
        return when(is_valid, get(envelope["values"], 0))

    return bind(parsed, extract_single_value)


def _is_ambiguous(value: Column, fields: StructType) -> Column:
    coercion_checks = [
        value[field.name].rlike(_STRINGIFIED_VALUE_PATTERN)
        for field in fields
        if field.dataType == TEXT
    ]
    return reduce(or_, coercion_checks, lit(False)).eqNullSafe(True)


def _mark_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1"')


def _strip_marker(raw: Column) -> Column:
    return substr(raw, lit(len(_STRING_MARKER) + 1))


def _build_raw_schema(fields: StructType) -> StructType:
    return StructType(
        [StructField(_STRING_MARKER + field.name, TEXT) for field in fields]
    )


def _cast_fields(raw: Column, fields: StructType) -> Column:
    return struct(
        *[
            _cast_value(raw[_STRING_MARKER + field.name], field.dataType).alias(
                field.name
            )
            for field in fields
        ]
    )


def _cast_value(raw: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return when(raw.startswith(_STRING_MARKER), _strip_marker(raw))
    if data_type == NUMBER:
        # A number that overflows a double is read as the raw string "Infinity", including the quotes.
        return btrim(raw, lit('"')).try_cast(NUMBER)
    if data_type == FLAG:
        return when(raw.isin("true", "false"), raw == "true")
    raise TypeError(
        f"JSON fields must be string, double or boolean, not {data_type.simpleString()}"
    )


def _infer_json_type(raw: Column) -> Column:
    return (
        when(raw.isNull(), "null")
        .when(raw.startswith(_STRING_MARKER), "string")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .when(raw.isin("true", "false"), "boolean")
        .otherwise("number")
    )
