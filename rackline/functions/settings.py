"""Slot settings strings: ``NAME="value" `` pairs kept in one text column.

A value never contains a double quote but may span lines. Parsing is done
per row with array expressions, so reading settings never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One KEY="value" pair; the key is any run of characters other than
# white space, '=' and '"'.
PAIR_PATTERN = r'([^\s="]+)="([^"]*)"'


def setting_keys(env: Column) -> Column:
    return F.regexp_extract_all(env, F.lit(PAIR_PATTERN), F.lit(1))


def setting_values(env: Column) -> Column:
    return F.regexp_extract_all(env, F.lit(PAIR_PATTERN), F.lit(2))


def setting_pairs(env: Column) -> Column:
    """Array of struct(key, value) in text order."""
    return F.arrays_zip(setting_keys(env).alias("key"), setting_values(env).alias("value"))


def first_setting(env: Column, key: str) -> Column:
    """Value of the first ``key="..."`` pair, NULL when absent."""
    keys, values = setting_keys(env), setting_values(env)
    pos = F.array_position(keys, F.lit(key))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def last_setting(env: Column, key: str) -> Column:
    """Value of the last ``key="..."`` pair, NULL when absent."""
    keys, values = F.reverse(setting_keys(env)), F.reverse(setting_values(env))
    pos = F.array_position(keys, F.lit(key))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def last_wins(pairs: Column) -> Column:
    """Keep, for every key, only its last pair; order of survivors is kept.

    ``pairs`` is evaluated again inside the lambda, so pass a column
    reference, not the parsing expression.
    """
    return F.filter(
        pairs,
        lambda x, i: ~F.exists(
            F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))),
            lambda y: y["key"] == x["key"]),
    )


def encode_pair(key: Column, value: Column) -> Column:
    """``KEY="value" `` with the trailing space the stored format uses."""
    return F.concat(key, F.lit('="'), value, F.lit('" '))
