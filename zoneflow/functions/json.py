"""Strict JSON parsing, and the types that JSON values imply."""

from __future__ import annotations

import uuid
from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName, bind, column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

# The last key of an envelope. No text can know it, and so pass for whole by closing the envelope early.
_SENTINEL_KEY = f"closed_{uuid.uuid4().hex}"
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*"


class JsonType(IntFlag):
    """The kinds of JSON value, as bits, so that ``bit_or`` sums up any number of values."""

    NULL = 1
    INTEGER = 2
    FRACTION = 4
    BOOLEAN = 8
    STRING = 16
    OBJECT = 32
    ARRAY = 64


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """The declared ``fields`` (DDL) of a text that is exactly one JSON object, or null for other text.

    ``from_json`` alone would accept Python notation, ignore text after the object and return the
    readable start of a cut-off one. A value of the wrong shape is null and leaves its neighbours
    alone; only texts that hold such a value take the slower way through a variant.
    """
    enveloped = _wrap_in_envelope(text)
    envelope_fields = f"body ARRAY<STRUCT<{fields}>>, {_SENTINEL_KEY} BOOLEAN"
    parsed = F.from_json(
        enveloped, f"{envelope_fields}, mismatch STRING", _STRICT_JSON_OPTIONS
    )
    tolerant = F.try_parse_json(enveloped).try_cast(f"STRUCT<{envelope_fields}>")
    chosen = bind(
        parsed, lambda it: F.when(it.mismatch.isNull(), it.dropFields("mismatch"))
    )
    return bind(F.coalesce(chosen, tolerant), _unwrap_envelope)


def parse_value(text: ColumnOrName) -> Column:
    """A text that is exactly one JSON value as a variant, or null. Of an object's repeated keys, the last counts.

    A key that is repeated further inside makes the text unreadable, since a variant cannot hold it.
    """
    parsed = F.try_parse_json(_wrap_in_envelope(text)).try_cast(
        f"STRUCT<body ARRAY<VARIANT>, {_SENTINEL_KEY} BOOLEAN>"
    )
    return F.coalesce(
        bind(parsed, _unwrap_envelope), F.to_variant_object(_parse_map(text, "VARIANT"))
    )


def parse_string_map(text: ColumnOrName) -> Column:
    """A JSON object as a map of texts: strings decoded, numbers as they were written, and anything else as JSON."""

    def as_written(name: Column, parsed: Column) -> Column:
        spellings = F.regexp_extract_all(
            column(text),
            F.concat(F.lit(r'"\Q'), name, F.lit(rf'\E"\s*:\s*({_NUMBER_PATTERN})')),
        )
        equal = F.filter(
            spellings,
            lambda spelling: spelling.try_cast("double") == parsed.try_cast("double"),
        )
        return F.coalesce(
            F.when(~name.contains("\\"), F.try_element_at(equal, F.lit(-1))), parsed
        )

    return F.transform_values(_parse_map(text, "STRING"), as_written)


def get_json_type(value: ColumnOrName) -> Column:
    """The :class:`Kind` of a variant. Numbers are integers if written without fraction or exponent."""

    def of_type(name: Column) -> Column:
        # Integers too large for BIGINT are the only numbers that give so many digits and no decimals.
        huge_integer = name.rlike(r"^DECIMAL\((19|[23][0-9]),0\)")
        return (
            F.when(name == "STRING", JsonType.STRING.value)
            .when((name == "BIGINT") | huge_integer, JsonType.INTEGER.value)
            .when(
                name.startswith("DECIMAL") | (name == "DOUBLE"), JsonType.FRACTION.value
            )
            .when(name == "BOOLEAN", JsonType.BOOLEAN.value)
            .when(name.startswith("OBJECT"), JsonType.OBJECT.value)
            .when(name.startswith("ARRAY"), JsonType.ARRAY.value)
            .otherwise(JsonType.NULL.value)
        )

    return bind(F.schema_of_variant(value), of_type)


def infer_type(kinds: ColumnOrName) -> Column:
    """The type that a field needs to hold values of the given :class:`Kind` bits.

    It is ``void`` if all are null, and ``string`` for kinds that have no type in common.
    """
    present = column(kinds).bitwiseAND((~JsonType.NULL).value)
    return (
        F.when(present == 0, "void")
        .when(present == JsonType.INTEGER.value, "bigint")
        .when(
            present.isin(
                JsonType.FRACTION.value, (JsonType.INTEGER | JsonType.FRACTION).value
            ),
            "double",
        )
        .when(present == JsonType.BOOLEAN.value, "boolean")
        .when(present == JsonType.OBJECT.value, "struct")
        .when(present == JsonType.ARRAY.value, "array")
        .otherwise("string")
    )


def as_string(value: ColumnOrName) -> Column:
    """A variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", column(value).cast("string"))


def as_integer(value: ColumnOrName) -> Column:
    """A variant as ``BIGINT`` if it is a number without fraction or exponent, else null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", column(value).try_cast("bigint")
    )


def as_number(value: ColumnOrName) -> Column:
    """A variant as ``DOUBLE`` if it is a JSON number, else null. Digits in quotes are no number."""
    return F.to_json(value).try_cast("double")


def _parse_map(text: ColumnOrName, value_type: str) -> Column:
    """An object as a map with the last value of each key, or null for other text."""

    def last_of_each(entries: Column) -> Column:
        keys = entries["key"]
        last = F.filter(
            entries,
            lambda entry, at: ~F.array_contains(
                F.slice(keys, at + 2, F.size(keys)), entry.key
            ),
        )
        return F.map_from_entries(last)

    schema = f"body ARRAY<MAP<STRING, {value_type}>>, {_SENTINEL_KEY} BOOLEAN, mismatch STRING"
    parsed = F.from_json(_wrap_in_envelope(text), schema, _STRICT_JSON_OPTIONS)
    members = bind(
        parsed, lambda it: F.when(it.mismatch.isNull(), _unwrap_envelope(it))
    )
    return bind(F.map_entries(members), last_of_each)


def _wrap_in_envelope(text: ColumnOrName) -> Column:
    """Wrap a text so that the parser reaches the closing key only if the whole text is well formed."""
    return F.concat(
        F.lit('{"body":['), column(text), F.lit(f'],"{_SENTINEL_KEY}":true}}')
    )


def _unwrap_envelope(envelope: Column) -> Column:
    return F.when(
        envelope[_SENTINEL_KEY] & (F.size(envelope.body) == 1), F.get(envelope.body, 0)
    )
