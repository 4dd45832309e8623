"""Column expressions for names and captured text.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Project names: ASCII letters and digits, hyphens only inside.
PROJECT_NAME_PATTERN = r"\A[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\z"

# Leading and trailing white space: spaces, tabs and line breaks.
_OUTER_SPACE = r"\A[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+\z"


def strip_space(col: Column) -> Column:
    """Remove outer spaces, tabs and line breaks; NULL stays NULL.

    ``trim`` only removes spaces, so a regular expression does the work.
    """
    return F.regexp_replace(col, _OUTER_SPACE, "")


def name_code(trimmed: Column) -> Column:
    """0 for a valid project name, 3 otherwise (NULL and empty included)."""
    ok = trimmed.isNotNull() & trimmed.rlike(PROJECT_NAME_PATTERN)
    return F.when(ok, F.lit(0)).otherwise(F.lit(3)).cast("int")


def name_key(trimmed: Column) -> Column:
    """Case-insensitive comparison key of a project name."""
    return F.lower(trimmed)


def split_ws(col: Column) -> Column:
    """Words of a line split on runs of white space, ignoring outer space."""
    return F.split(F.regexp_replace(col, r"\A\s+|\s+\z", ""), r"\s+")


def ws_field(col: Column, n: int) -> Column:
    """The n-th (1-based) white-space separated field, NULL if absent."""
    words = split_ws(col)
    return F.when(F.size(words) >= n, F.element_at(words, n))


def strip_line_breaks(col: Column) -> Column:
    """Remove trailing carriage returns and line feeds."""
    return F.regexp_replace(col, r"[\r\n]+\z", "")


def last_line(col: Column) -> Column:
    """Text after the last line feed of a value whose trailing breaks were removed."""
    return F.substring_index(col, "\n", -1)


def url_decode_keep_plus(col: Column) -> Column:
    """URL-decode, keeping a literal '+' (plain decoding would turn it into a space)."""
    return F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))
