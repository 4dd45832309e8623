"""IPv4 text and integer conversions as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"\A(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def ip_to_long(col: Column) -> Column:
    """Dotted IPv4 text to its 32-bit value as a long; NULL when malformed."""
    octets = [F.regexp_extract(col, _DOTTED, i).try_cast("long") for i in range(1, 5)]
    valid = col.rlike(_DOTTED)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


def long_to_ip(col: Column) -> Column:
    """A 32-bit value as dotted IPv4 text."""
    return F.concat_ws(
        ".",
        F.shiftright(col, 24).bitwiseAND(255).cast("string"),
        F.shiftright(col, 16).bitwiseAND(255).cast("string"),
        F.shiftright(col, 8).bitwiseAND(255).cast("string"),
        col.bitwiseAND(255).cast("string"),
    )


def prefix24(col: Column) -> Column:
    """The first three dotted octets of an address as text."""
    return F.substring_index(col, ".", 3)


def last_octet(col: Column) -> Column:
    return F.substring_index(col, ".", -1).try_cast("int")
