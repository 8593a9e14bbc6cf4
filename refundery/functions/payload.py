"""Strict JSON parsing of response bodies.

By default, Spark's parsers accept single quotes and trailing content, and reject a whole array
when one element does not match the schema. These expressions accept only standard JSON, and
discard only the mismatched value.
"""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from refundery.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Appended to the input and parsed only if the input is complete. Random, so a body cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ZERO_PATTERN = r"-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?"
_EMPTY_JSON_PATTERN = rf'\A{_WHITESPACE_PATTERN}(?:\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}|""|null|false|{_ZERO_PATTERN}){_WHITESPACE_PATTERN}\z'
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_DECIMAL_PATTERN = r"-?\d++[.eE][\d.eE+-]*+"
_NEXT_DECIMAL_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-])*+)({_DECIMAL_PATTERN})'
)
_MARKED_LITERAL_PATTERN = r'(")~((?:[^"\\]++|\\.)*+)"|"#([^"]*+)"'


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value. Returns false for null."""
    # Fast path: an array of objects can be validated without materialising their field values.
    is_object_array = text.startswith("[{") & _is_single_json_value(
        text, f"array<struct<{_END_SENTINEL}:int>>", f'[{{"{_END_SENTINEL}":1}}]'
    )
    return F.when(is_object_array, True).otherwise(
        _is_single_json_value(text, "string", f'"{_END_SENTINEL}"')
    )


def is_empty_json(text: Column) -> Column:
    """Check whether `text` is an empty or falsy JSON value: `[]`, `{}`, `""`, `null`, `false` or zero."""
    # Short-circuit the two common cases, since the regex has to decode the whole string.
    return (text == "[]") | (~text.startswith("[{") & text.rlike(_EMPTY_JSON_PATTERN))


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse `text` as a single JSON value, returning null unless it fully matches `data_type`."""
    envelope_schema = (
        StructType()
        .add("items", ArrayType(data_type))
        .add(_END_SENTINEL, "boolean")
        .add("rejected", "string")
    )
    parsed = F.from_json(
        _wrap_text('{"items":[', text, f'],"{_END_SENTINEL}":true}}'),
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "rejected"},
    )

    def extract_single_item(envelope: Column) -> Column:
        return F.when(
            envelope["rejected"].isNull()
            & envelope[_END_SENTINEL]
            & (F.size(envelope["items"]) == 1),
            envelope["items"][0],
        )

    return let(parsed, extract_single_item)


def parse_elements(body: Column) -> Column:
    """Parse a valid JSON array into an array of variants, treating a single object as one element."""
    elements = parse_json_strict(body, ArrayType(VariantType()))
    single_object = F.array(parse_json_strict(body, VariantType()))
    return F.when(_starts_with_bracket(body, "["), elements).when(
        _starts_with_bracket(body, "{"), single_object
    )


def parse_records(body: Column, record_type: StructType) -> Column:
    """Parse `body` into `array<struct<record_no, record>>`, or null if it is not an array or object.

    A single object becomes record 1. An array yields one record per object or null element,
    numbered by its position in the original array. Duplicate keys keep the last value. On a type
    mismatch, string fields get the value's JSON text and other fields get null.

    An array that matches the schema (the common case) is parsed in one pass. Other bodies fall
    back to parsing one nesting level at a time.
    """

    def add_record_no(record: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("record_no"), record.alias("record"))

    def decode_record(element: Column, index: Column) -> Column:
        is_record = element.isNull() | element.startswith("{")
        return F.when(is_record, add_record_no(_decode(element, record_type), index))

    can_use_fast_path = body.startswith("[") & ~_may_have_decimal_in_string_field(
        body, record_type
    )
    fast_path_records = F.when(
        can_use_fast_path, parse_json_strict(body, ArrayType(record_type))
    )
    elements = F.from_json(_mark_literals(_as_json_array(body)), "array<string>")
    return F.coalesce(
        F.transform(fast_path_records, add_record_no),
        F.filter(
            F.transform(elements, decode_record), lambda record: record.isNotNull()
        ),
    )


def _is_single_json_value(text: Column, item_type: str, sentinel: str) -> Column:
    """Check whether `[text, sentinel]` parses as a two-element array of `item_type` ending in `sentinel`."""

    def parse_array(json_array: Column) -> Column:
        return F.from_json(json_array, f"array<{item_type}>", _STRICT_JSON_OPTIONS)

    return F.slice(
        parse_array(_wrap_text("[", text, f",{sentinel}]")), 2, 2
    ).eqNullSafe(parse_array(F.lit(f"[{sentinel}]")))


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return text.startswith(bracket) | text.rlike(
        rf"\A{_WHITESPACE_PATTERN}{re.escape(bracket)}"
    )


def _as_json_array(body: Column) -> Column:
    """Return a valid JSON array unchanged, wrap a valid object in an array, and return null otherwise."""
    json_array = F.when(_starts_with_bracket(body, "["), body).when(
        _starts_with_bracket(body, "{"), _wrap_text("[", body, "]")
    )
    return F.when(is_json(body), json_array)


def _may_have_decimal_in_string_field(body: Column, record_type: StructType) -> Column:
    """Check whether a string field may contain a number such as `1.50`, which Spark would normalise to `1.5`."""
    key_pattern = "|".join(
        map(re.escape, sorted(set(_iter_string_field_names(record_type))))
    )
    has_decimal = body.rlike(
        rf"[:,\[]{_WHITESPACE_PATTERN}{_DECIMAL_PATTERN}{_WHITESPACE_PATTERN}[,\]}}]"
    )
    return has_decimal & body.rlike(
        rf'"(?:{key_pattern})"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_DECIMAL_PATTERN}|[\[{{])'
    )


def _iter_string_field_names(
    data_type: DataType, field_name: str = ""
) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_field_names(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_field_names(data_type.elementType, field_name)
    elif isinstance(data_type, StringType):
        yield field_name


def _mark_literals(json_text: Column) -> Column:
    """Prefix every string with `~` so that `"12"` can be distinguished from `12` after unquoting.

    Decimal numbers become strings prefixed with `#` to preserve their original formatting.
    """
    return F.regexp_replace(
        F.regexp_replace(json_text, _STRING_LITERAL_PATTERN, '"~$1"'),
        _NEXT_DECIMAL_PATTERN,
        '$1"#$2"',
    )


def _decode(value: Column, data_type: DataType) -> Column:
    """Convert the text of a JSON value marked by `_mark_literals` to `data_type`."""
    if isinstance(data_type, StructType):
        string_schema = StructType(
            [StructField(f"~{name}", StringType()) for name in data_type.names]
        )

        def decode_fields(raw_struct: Column) -> Column:
            return F.struct(
                *(
                    _decode(raw_struct[f"~{f.name}"], f.dataType).alias(f.name)
                    for f in data_type
                )
            )

        return F.when(
            value.startswith("{"), let(F.from_json(value, string_schema), decode_fields)
        )
    if isinstance(data_type, ArrayType):
        elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        return F.transform(
            elements, lambda element: _decode(element, data_type.elementType)
        )
    if isinstance(data_type, NumericType):
        return F.ltrim(value, F.lit("#")).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    string_value = F.when(value.startswith("~"), F.substr(value, F.lit(2)))
    if isinstance(data_type, StringType):
        literal_text = string_value.when(
            value.startswith("#"), F.substr(value, F.lit(2))
        )
        return literal_text.otherwise(
            F.regexp_replace(value, _MARKED_LITERAL_PATTERN, "$1$2$1$3")
        )
    return string_value.try_cast(data_type)


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
