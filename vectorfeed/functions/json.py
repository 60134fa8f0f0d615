"""Strict JSON checks built from Spark's JSON functions.

Spark's JSON readers stop after the first complete value and ignore what
follows, so ``{"a":1} junk`` parses.  A text is taken as exactly one JSON
value only when it still parses as the value of a field that is followed by
another field: any trailing text then breaks the wrapping object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN = '{"__value":'
_CLOSE = ',"__end":0}'


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is one complete JSON value, optionally surrounded by white space."""
    keys = F.json_object_keys(F.concat(F.lit(_OPEN), text, F.lit(_CLOSE)))
    return F.coalesce(keys == F.array(F.lit("__value"), F.lit("__end")), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object (trailing text makes it false)."""
    return is_one_json_value(text) & F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def has_repeated_keys(keys: Column) -> Column:
    """True when an array of field names holds a name twice."""
    return F.size(F.array_distinct(keys)) < F.size(keys)


# An escaped UTF-16 surrogate pair (😀), not preceded by a backslash.
_SURROGATE_PAIR = r"(?<!\\)\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})"


def _hex_byte(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def _pair_to_char(match: Column) -> Column:
    """The character an escaped surrogate pair stands for, built from its UTF-8 bytes."""
    high = F.conv(F.substr(match, F.lit(3), F.lit(4)), 16, 10).cast("long")
    low = F.conv(F.substr(match, F.lit(9), F.lit(4)), 16, 10).cast("long")
    cp = F.lit(0x10000) + F.shiftleft(high - 0xD800, 10) + (low - 0xDC00)
    utf8 = F.concat(
        _hex_byte(F.shiftright(cp, 18).bitwiseOR(F.lit(0xF0))),
        _hex_byte(F.shiftright(cp, 12).bitwiseAND(F.lit(0x3F)).bitwiseOR(F.lit(0x80))),
        _hex_byte(F.shiftright(cp, 6).bitwiseAND(F.lit(0x3F)).bitwiseOR(F.lit(0x80))),
        _hex_byte(cp.bitwiseAND(F.lit(0x3F)).bitwiseOR(F.lit(0x80))),
    )
    return F.decode(F.unhex(utf8), "UTF-8")


def unescape_surrogate_pairs(text: Column) -> Column:
    """Write characters outside the Basic Multilingual Plane as themselves in JSON text.

    When Spark turns a nested JSON value back into text it escapes such a
    character as a surrogate pair (``\\uD83D\\uDE00``).  The pairs are found,
    turned into their characters, and the text is stitched back together.
    """
    parts = F.split(text, _SURROGATE_PAIR, -1)
    chars = F.transform(F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0), _pair_to_char)
    stitched = F.array_join(F.zip_with(parts, F.concat(chars, F.array(F.lit(""))), lambda p, c: F.concat(p, c)), "")
    return F.when(text.rlike(_SURROGATE_PAIR), stitched).otherwise(text)


def mark_strings(text: Column) -> Column:
    """JSON text in which every string, field names included, begins with ``s`` and has lost its escapes.

    Spark's JSON reader gives values as text, so "31" and 31 come out alike.
    Reading the marked text in the same way tells them apart.
    """
    return F.regexp_replace(F.regexp_replace(text, r"(?s)\\.", ""), r'"([^"]*)"', '"s$1"')


def value_types(text: Column) -> Column:
    """The types of a JSON object's top-level values in their order, repeated names included.

    A type is ``string``, ``number``, ``boolean``, ``object``, ``array`` or
    ``null``, as the value is written.
    """

    def type_of(marked: Column) -> Column:
        return (
            F.when(marked.isNull(), "null")
            .when(marked.startswith("s"), "string")
            .when(marked.startswith("{"), "object")
            .when(marked.startswith("["), "array")
            .when(marked.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    return F.transform(F.map_values(F.from_json(mark_strings(text), "MAP<STRING, STRING>")), type_of)


def unescape_map_values(doc: Column, marked: Column) -> Column:
    """``unescape_surrogate_pairs`` on the nested values (objects and arrays) of a name-to-text map.

    ``marked`` is the same map read from the marked text; it is looked at only
    for documents with a value that may need it.  No name may repeat.
    """
    suspect = F.exists(F.map_values(doc), lambda v: v.rlike(r"^[{\[]") & v.rlike(_SURROGATE_PAIR))
    values = F.zip_with(
        F.map_values(doc), F.map_values(marked), lambda v, m: F.when(m.startswith("s"), v).otherwise(unescape_surrogate_pairs(v))
    )
    return F.when(suspect, F.map_from_arrays(F.map_keys(doc), values)).otherwise(doc)
