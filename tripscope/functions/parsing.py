"""Strict parsing of text fields, as Spark expressions.

Raw trip lines are split at every comma with no quoting convention, and each
field loses its surrounding white space (carriage returns included).  A value
is readable only if it has the exact expected form; anything else becomes
null so that the caller can drop, quarantine or fail on it.  All checks are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around fields: space, tab, line feed, vertical tab,
# form feed and carriage return.
_BLANK_CHARS = " \t\n\u000b\f\r"

# Exactly yyyy-MM-dd HH:mm:ss.
_WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Rejects empty text, 'NA', '1.2.3', hex and 'NaN'.
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# A decimal integer with an optional leading '-'.
_INTEGER_PATTERN = r"^-?\d+$"

# Tokens of a saved count line: runs of anything but space, tab and CR.
_COUNT_TOKEN_PATTERN = r"[^ \t\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove white space, carriage returns included, from both ends."""
    return F.btrim(_col(c), F.lit(_BLANK_CHARS))


def split_fields(line: Column | str, keep: int | None = None) -> Column:
    """Split a line at every comma, keeping empty trailing fields.

    With ``keep`` only the first ``keep`` fields are separated and the rest
    of the line stays in one last element; a long trailing note is then not
    cut into pieces nobody reads.
    """
    return F.split(_col(line), ",", -1 if keep is None else keep + 1)


def parse_wallclock(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to ``TIMESTAMP_NTZ``; null unless the text has
    exactly that form and names a real calendar time (no Feb 30, no hour 25)."""
    text = _col(text)
    return F.when(text.rlike(_WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def parse_decimal_float(text: Column | str) -> Column:
    """A decimal number read as a 32-bit float; null if not a plain number."""
    text = _col(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("float"))


def count_line_tokens(line: Column | str) -> Column:
    """Tokens of a saved count line: split on runs of spaces, tabs and CRs."""
    return F.regexp_extract_all(_col(line), F.lit(_COUNT_TOKEN_PATTERN), 0)


def parse_count(text: Column | str) -> Column:
    """A signed 64-bit decimal integer; null if malformed or out of range."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
