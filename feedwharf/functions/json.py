"""Column expressions for inspecting JSON lines without a declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    from_json,
    least,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
)

# Column where Spark's parsers store the raw text of a malformed record.
CORRUPT_RECORD_COL = "_feedwharf_unparsed"

_STRING_REGEX = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NUMBER_REGEX = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_REFORMATTED_NUMBER_REGEX = r'(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")'

# Variant types that map unambiguously to a JSON type.
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "BIGINT": "integer",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def is_json_object(line: Column, single_quotes: bool = True) -> Column:
    """Check whether a non-blank line is a single JSON object. Only the syntax is validated."""
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
        "allowSingleQuotes": single_quotes,
    }
    return from_json(line, f"{CORRUPT_RECORD_COL} string", options)[
        CORRUPT_RECORD_COL
    ].isNull()


def parse_json_fields(line: Column) -> Column:
    """Parse top-level fields into a name-to-variant map; null if the line isn't a single object."""
    return from_json(line, "map<string, variant>")


def extract_big_integer_fields(line: Column) -> Column:
    """Parse top-level fields into a string map if the line may contain an integer of 19+ digits."""
    return when(line.rlike(r"\d{19}"), from_json(line, "map<string, string>"))


def value_kind(value: Column, value_text: Column) -> Column:
    """Return a variant's JSON type: null, boolean, integer, number, string, array or object.

    Variants store integers wider than 64 bits the same way as fractional numbers. ``value_text``,
    the field's entry from ``extract_big_integer_fields``, distinguishes the two.
    """
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(*map(lit, chain.from_iterable(_JSON_TYPE_NAMES.items())))
    is_integer = value_text.rlike(r"\A-?\d+\z")
    fallback_type = (
        when(value.isNull(), "null").when(is_integer, "integer").otherwise("number")
    )
    return coalesce(type_map[variant_type], fallback_type)


def may_contain_reformatted_number(columns: Sequence[str]) -> Column:
    """Check whether any column looks like a number that ``from_json`` converted to a string.

    ``from_json`` reformats such numbers (1.50 to 1.5, 1e3 to 1000.0), whereas the file reader
    preserves the original text.
    """
    # Digits, quotes and the minus sign sort before the colon, so most rows can skip the regex.
    starts_like_number = least(lit(":"), *columns) < ":"
    return starts_like_number & concat_ws("\n", *columns).rlike(
        rf"(?m)^{_REFORMATTED_NUMBER_REGEX}$"
    )


def quote_numbers(line: Column, field_names: Sequence[str]) -> Column:
    """Quote the numeric values of the given fields in ``line``, preserving their exact text."""
    names_regex = "|".join(map(re.escape, field_names))
    key_regex = rf"""["'](?:{names_regex})["']\s*+:\s*+"""
    # Each match resumes where the last ended and consumes whole strings, so none starts inside one.
    return regexp_replace(
        line,
        rf"""\G((?>{_STRING_REGEX}|[^"']++)*?{key_regex})({_NUMBER_REGEX})""",
        '$1"$2"',
    )
