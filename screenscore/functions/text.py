"""Decoding and line clean-up of raw payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line of a rating CSV file.
RATING_HEADER = "date,film_id,user_id,rate"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary payload as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    Null stays null and an empty payload gives the empty string.  Never fails.
    """
    return F.make_valid_utf8(col_of(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the payload decodes without replacement; null for null."""
    return F.is_valid_utf8(col_of(value).cast("string"))


def strip_one_cr(text: Column | str) -> Column:
    """Remove exactly one trailing carriage return, if any."""
    t = col_of(text)
    return F.when(t.endswith("\r"), F.substring(t, F.lit(1), F.length(t) - F.lit(1))).otherwise(t)


def decode_latin1(value: Column | str) -> Column:
    """Binary line decoded as ISO-8859-1; every byte maps to one character."""
    return F.decode(col_of(value), "ISO-8859-1")
