"""Strict date parsing with a configurable cutoff for two-digit years."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import add_months, try_to_date, when, year

ISO_DATE_PATTERN = "yyyy-MM-dd"
TWO_DIGIT_YEAR_CUTOFF = 2030

# Regex for each supported date pattern symbol.
_SYMBOL_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d{2}",
    "MMMM": r"[A-Za-z]{3,9}",
    "MMM": r"[A-Za-z]{3}",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
}


def parse_date(
    text: Column, pattern: str, last_year: int = TWO_DIGIT_YEAR_CUTOFF
) -> Column:
    """Parse ``text`` as a date, returning null unless it is valid and fully matches ``pattern``.

    Spark maps ``yy`` to 2000-2099; here it maps to the 100-year window ending at ``last_year``.
    A regex filters out malformed strings first, because Spark's parser throws and catches an
    exception for each one and is lenient about the number of digits.
    """
    symbols = [match.group() for match in re.finditer(r"(.)\1*", pattern)]
    regex = "".join(_symbol_to_regex(symbol) for symbol in symbols)
    parsed_date = try_to_date(when(text.rlike(rf"\A{regex}\z"), text), pattern)
    if "yy" not in symbols:
        return parsed_date
    if not 2000 <= last_year <= 2099:
        raise ValueError(f"last_year must lie from 2000 to 2099, not {last_year}")
    return add_months(
        parsed_date, when(year(parsed_date) > last_year, -100 * 12).otherwise(0)
    )


def _symbol_to_regex(symbol: str) -> str:
    if symbol in _SYMBOL_REGEXES:
        return _SYMBOL_REGEXES[symbol]
    if re.match(r"[A-Za-z'\[\]]", symbol):
        raise ValueError(
            f"date patterns may use {', '.join(_SYMBOL_REGEXES)}, not {symbol!r}"
        )
    return re.escape(symbol)
