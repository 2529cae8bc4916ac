"""Typing of one CSV rating line into (date, film_id, user_id, rate).

The rules are strict and positional: the line is split on every comma with
no quoting and no trimming, missing fields are null, extra fields are
ignored, and a bad field never nulls its neighbours.

Every expression here is cheap on purpose.  The optimizer copies a parsed
column into each filter and derived column that uses it, so a field is
checked with one anchored ``rlike`` and its parts are cut at fixed
positions instead of by regex groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_of, decode_utf8, strip_one_cr

# Accepted event-time forms: yyyy-MM-dd or yyyy-MM-dd HH:mm:ss (read as UTC).
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# Accepted integers: an optional minus sign and ASCII digits.
INT_PATTERN = r"^-?[0-9]+\z"


def _digits(field: Column, pos: int, n: int) -> Column:
    return F.substring(field, pos, n).try_cast("int")


def parse_event_time(field: Column) -> Column:
    """A real calendar time of the accepted forms, as a UTC instant, else null.

    The form is checked by one anchored pattern (hours 00-23, minutes and
    seconds 00-59); the date part is cast to DATE, which rejects impossible
    days such as February 30; the instant is built from epoch arithmetic, so
    it never depends on the session time zone.
    """
    day = F.substring(field, 1, 10).try_cast("date")
    clock = F.when(F.length(field) == 19,
                   _digits(field, 12, 2) * 3600 + _digits(field, 15, 2) * 60 + _digits(field, 18, 2)
                   ).otherwise(F.lit(0))
    seconds = F.unix_date(day).cast("bigint") * F.lit(86400) + clock
    return F.when(field.rlike(DATE_PATTERN), F.timestamp_seconds(seconds))


def parse_int(field: Column) -> Column:
    """An optional minus and ASCII digits within the int range, else null."""
    return F.when(field.rlike(INT_PATTERN), field.try_cast("int"))


def csv_field(line: Column, i: int) -> Column:
    """The i-th (0-based) comma-separated field of ``line``, null when missing.

    Works on the UTF-8 bytes with ``substring_index``, with no regex and no
    string conversion, so the copies the optimizer makes of it stay cheap.
    """
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    upto = F.substring_index(line, ",", i + 1)
    field = F.substring_index(upto, ",", -1) if i > 0 else upto
    return F.when(commas >= F.lit(i), field) if i > 0 else field


def rating_line_fields(line: Column | str) -> list[Column]:
    """Typed (date, film_id, user_id, rate) columns of an already-cleaned line."""
    line = col_of(line)
    return typed_fields([csv_field(line, i) for i in range(4)])


def typed_fields(fields: list[Column]) -> list[Column]:
    """Typed (date, film_id, user_id, rate) columns of the first four text fields of a line."""
    return [
        parse_event_time(fields[0]).alias("date"),
        parse_int(fields[1]).alias("film_id"),
        parse_int(fields[2]).alias("user_id"),
        parse_int(fields[3]).alias("rate"),
    ]


def clean_payload_line(text: Column | str) -> Column:
    """The part of a payload that is parsed: first line, one trailing CR removed."""
    return strip_one_cr(F.substring_index(col_of(text), "\n", 1))


def clean_archive_line(line: Column | str) -> Column:
    """An archive line cleaned exactly as a payload: first line, one trailing CR removed."""
    return clean_payload_line(line)


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, with every column computed once however often later steps use it.

    The optimizer copies a column's expression into each filter and column above that uses it.  It does
    not reach through a generator, so the columns pass through one that gives a single row.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def parse_payload(value: Column | str) -> list[Column]:
    """Rating columns of a binary topic payload (null payload gives four nulls).

    The payload is decoded first: string functions count characters, and an
    invalid byte could otherwise swallow the comma or digit after it.
    """
    return rating_line_fields(clean_payload_line(decode_utf8(value)))


def parse_archive_line(line: Column | str) -> list[Column]:
    """Rating columns of one archive line, parsed exactly as a topic payload."""
    return rating_line_fields(clean_archive_line(line))


def parse_payloads_once(messages: DataFrame) -> DataFrame:
    """The ratings of :func:`parse_payload`, with each payload decoded and cut only once, whatever uses its fields."""
    line = clean_payload_line(decode_utf8("value"))
    names = ["date", "film_id", "user_id", "rate"]
    cut = computed_once(messages.select(*[csv_field(line, i).alias(name) for i, name in enumerate(names)]))
    return cut.select(*typed_fields([F.col(name) for name in names]))
