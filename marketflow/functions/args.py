"""Parsing of command-line arguments typed into the shop client."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, surrounding white space allowed.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_int32(c: Column) -> Column:
    """Integer value of the text when it is an optional sign and decimal digits
    (surrounding white space ignored) fitting 32 bits; null otherwise."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    as_dec = t.try_cast("decimal(38,0)")
    fits = as_dec.between(-2147483648, 2147483647)
    return F.when(c.rlike(_INT_TEXT) & fits, as_dec.cast("int"))
