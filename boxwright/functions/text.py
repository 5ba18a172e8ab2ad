"""Column expressions for parsing lines, tokens, CSV cells and numbers. Whitespace is ASCII only."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\n\x0b\f\r"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_CSV_CELL = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def lines(text: Column | str) -> Column:
    """Split on LF or CRLF, ignoring one trailing newline. Returns null for empty text."""
    body = F.regexp_replace(F.nullif(text, F.lit("")), r"\r?\n\z", "")
    return F.split(body, r"\r?\n")


def is_filled(line: Column | str) -> Column:
    """Return whether a line contains any non-whitespace character."""
    return F.regexp_like(line, F.lit(r"\S"))


def non_blank_lines(text: Column | str) -> Column:
    """Return the non-blank lines."""
    return F.filter(lines(text), is_filled)


def header_line(text: Column | str) -> Column:
    """Return the first line, without its line terminator or byte-order mark."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), r"^\x{FEFF}|\r\z", "")


def data_lines(text: Column | str) -> Column:
    """Return the non-blank lines after the header."""
    return non_blank_lines(F.get(F.split(text, "\n", 2), 1))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; ``trim`` would leave tabs."""
    return F.btrim(text, F.lit(_WHITESPACE))


def tokens(line: Column | str) -> Column:
    """Split a line into whitespace-separated tokens."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def csv_cells(line: Column | str) -> Column:
    """Split a CSV line into any number of cells and unquote them. Cells are not trimmed."""

    def unquote(cell: Column) -> Column:
        unquoted = F.regexp_replace(F.regexp_replace(cell, r'^"|"\z', ""), '""', '"')
        return F.when(cell.like('"%"'), unquoted).otherwise(cell)

    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), 1)
    has_quotes = F.contains(line, F.lit('"'))
    return F.when(has_quotes, F.transform(raw_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    value = F.col(text) if isinstance(text, str) else text
    return F.when(value.rlike(rf"^(?:{pattern})\z"), value.try_cast(data_type))


def integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as INT. Anything else, including ``1.0``, is null."""
    return _cast_if_matches(text, r"[+-]?\d+", "int")


def number(text: Column | str) -> Column:
    """Parse a decimal or ``nan``. Unlike a cast, this returns null for ``1d`` or ``Infinity``."""
    return _cast_if_matches(text, f"{_DECIMAL}|nan", "double")


def finite_number(text: Column | str) -> Column:
    """Parse a finite decimal, returning null for ``nan``, overflow or invalid input."""
    value = _cast_if_matches(text, _DECIMAL, "double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def extract_setting(text: Column | str, key: str) -> Column:
    """Return the stripped value of the last ``<key>: <value>`` line, or null."""
    pattern = rf"(?md)^[^\S\n]*+{re.escape(key)}[^\S\n]*+:(.*)"
    return strip(
        F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(-1))
    )
