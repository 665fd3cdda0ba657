"""Strict parsing of strings expected to contain exactly one JSON object."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse the string with ``schema``, returning null unless it is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with an unguessable sentinel, and is accepted only if the sentinel is parsed as the second and last element.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_END_SENTINEL, StringType())])
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    valid_arrays = F.filter(
        F.array(F.from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)),
        lambda items: (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL].isNotNull(),
    )
    return F.get(F.get(valid_arrays, 0), 0)


def quote_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote the numeric values of the given JSON fields to preserve their original formatting.

    Otherwise, ``from_json`` would read the code ``600010007.0`` into a string field as ``6.00010007E8``.
    """
    key_pattern = rf'"(?:{"|".join(map(re.escape, field_names))})"\s*+:\s*+'
    return F.regexp_replace(text, f"({key_pattern})({_JSON_NUMBER})", '$1"$2"')


def parse_json_members(text: Column) -> Column:
    """Return the top-level members of a JSON object, in source order, as an array of ``(name, json_type)``.

    The result is null unless the input is exactly one object. Parsing strips the quotes that distinguish ``"1"``
    from ``1``, so every string is first prefixed with an escaped quote as a type marker.
    """
    tagged_json = F.regexp_replace(text, _JSON_STRING, r'"\\"$1"')
    members = F.map_entries(
        parse_json_object(tagged_json, MapType(StringType(), StringType()))
    )
    return F.transform(
        members,
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("name"),
            _infer_json_type(F.substring(member["value"], 1, 1)).alias("json_type"),
        ),
    )


def _infer_json_type(first_char: Column) -> Column:
    return (
        F.when(first_char == '"', "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
