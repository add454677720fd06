"""Typed parsing of raw text columns into exact decimals, whole ids and dates.

Everything is a guarded native expression: a regular expression decides whether
the text has an accepted shape, and only then is it converted, so ANSI mode never
raises and no row is parsed by Python.

Parsing is staged (:func:`typed_frame`): text is stripped in one projection and
parsed in the next.  Catalyst keeps the two apart because each stripped value is
read several times, so no string is stripped more than once.  Plain integers and
ISO dates, by far the common case, take native casts after a shape check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import strip

DECIMAL_TYPE = "decimal(28,10)"

# Optional sign, digits with an optional fraction or a bare fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date layouts, tried in this order; the time of day is dropped.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_DATETIME_SPACE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
ISO_DATETIME_T = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# The three ISO layouts share year-month-day in front, so one pattern recognises them all.
ISO_ANY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"

# The largest whole number of 18 digits, which is as many as a decimal has before its point.
MAX_ID = 10**18 - 1

ID = "id"
DECIMAL = "decimal"
DATE = "date"

# Begins the names of columns that hold ids not written as plain digits.
OTHER = "_other_"


def decimal_from_stripped(s: Column) -> Column:
    """Exact decimal of already-stripped text, rounded half up to ten places; NULL
    unless the text is a plain number that fits ``decimal(28,10)``."""
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(DECIMAL_TYPE))


def whole_from_decimal(d: Column) -> Column:
    """The decimal as ``bigint`` when it is a whole number, else NULL."""
    return F.when(d == F.floor(d), d.cast("bigint"))


def as_written(s: Column) -> Column:
    """The whole number that is written exactly as ``s``, else NULL.  Needs no pattern, and holds for nearly all ids."""
    number = s.try_cast("bigint")
    return F.when((number.cast("string") == s) & number.between(-MAX_ID, MAX_ID), number)


def id_from_stripped(s: Column) -> Column:
    """A whole number as ``bigint`` from stripped text."""
    return F.coalesce(as_written(s), whole_from_decimal(decimal_from_stripped(s)))


def date_from_stripped(s: Column) -> Column:
    """Calendar date of stripped text in an accepted layout, else NULL.

    ISO text, once its exact shape (including a valid time of day) is checked, is
    read by Spark's native string-to-date cast, which validates the calendar day
    and ignores the time.  ``M/d/yyyy`` is put in that order first.
    """
    iso = s.rlike(ISO_ANY) & ~s.startswith("0000")
    us = s.rlike(US_DATE) & ~s.endswith("0000")
    return F.when(iso, s.try_cast("date")).when(us, F.regexp_replace(s, US_DATE, "$3-$1-$2").try_cast("date"))


def parse_decimal(c: Column) -> Column:
    """The exact decimal the text spells after edge stripping (single-column form)."""
    return decimal_from_stripped(strip(c))


def parse_id(c: Column) -> Column:
    """A whole number as ``bigint``: ``7``, ``7.0`` and `` 7 `` are 7, ``7.5`` is NULL."""
    return id_from_stripped(strip(c))


def parse_date(c: Column) -> Column:
    """Calendar date from the first layout matching the stripped text whole:
    ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``M/d/yyyy``."""
    return date_from_stripped(strip(c))


def iso_date_text(c: Column) -> Column:
    """The text rewritten as ``yyyy-MM-dd``, NULL where it is not a date."""
    return F.date_format(parse_date(c), "yyyy-MM-dd")


def typed_frame(df: DataFrame, kinds: Mapping[str, str], keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with each column in ``kinds`` parsed as ``id``, ``decimal`` or ``date``.

    Other columns pass through unchanged; ``keep`` limits and orders the output.
    """
    out_cols = list(keep) if keep is not None else list(df.columns)
    ids = [c for c in out_cols if kinds.get(c) == ID]
    stripped = df.select(*[(strip(F.col(c)) if c in kinds else F.col(c)).alias(c) for c in df.columns])
    # Ids written in another way are read as decimals in a column of their own, once instead of at each use.
    plain = stripped.withColumns(
        {OTHER + c: F.when(as_written(F.col(c)).isNull(), decimal_from_stripped(F.col(c))) for c in ids} | {c: as_written(F.col(c)) for c in ids}
    ) if ids else stripped
    parse = {DECIMAL: decimal_from_stripped, DATE: date_from_stripped, ID: lambda c: c}
    typed = {c: parse[kinds[c]](F.col(c)) if c in kinds else F.col(c) for c in out_cols}
    typed |= {c: F.coalesce(F.col(c), whole_from_decimal(F.col(OTHER + c))) for c in ids}
    return plain.select(*[typed[c].alias(c) for c in out_cols])
