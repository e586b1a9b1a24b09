"""Tests and conversions of text, and the quoting of column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import translate, when
from pyspark.sql.types import DataType, IntegralType, NumericType

_INTEGER_REGEX = r"\A[+-]?\d++\z"
_DECIMAL_REGEX = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_AMOUNT_REGEX = r"\A-?\$?(?:[1-9]\d{0,2}(?:,\d{3})++|\d++)(?:\.\d++)?\z"


def quoted(name: str) -> str:
    """A column name in the form that SQL text needs if it holds spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column) -> Column:
    """Whether ``text`` is empty or holds only spaces and tabs."""
    return _starts_with_space_or_control(text) & text.rlike(r"\A[ \t]*+\z")


def is_blank_or_control(text: Column) -> Column:
    """Whether ``text`` is empty or holds only spaces and control characters."""
    return _starts_with_space_or_control(text) & text.rlike(r"\A[\x00-\x20]*+\z")


def equals_ignoring_ascii_case(text: Column, word: str) -> Column:
    """Equality that ignores the case of A to Z and of no other letters."""
    return text.rlike(rf"(?i)\A{re.escape(word)}\z")


def parse_value(text: Column, data_type: DataType) -> Column:
    """``text`` as a value of ``data_type``, or null if it isn't one.

    Numeric types take plain numerals only, where a cast would also take ``12f`` or ``NaN``.
    """
    if isinstance(data_type, NumericType):
        numeral = (
            _INTEGER_REGEX if isinstance(data_type, IntegralType) else _DECIMAL_REGEX
        )
        text = when(text.rlike(numeral), text)
    return text.try_cast(data_type)


def strip_currency_formatting(text: Column) -> Column:
    """An amount such as ``$1,204.50`` without dollar sign and commas. Other text stays as it is."""
    return when(text.rlike(_AMOUNT_REGEX), translate(text, "$,", "")).otherwise(text)


def _starts_with_space_or_control(text: Column) -> Column:
    """A comparison that spares nearly all texts the cost of a pattern."""
    return text < "!"
