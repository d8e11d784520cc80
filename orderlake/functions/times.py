"""Instants, UTC dates and their text forms."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An ISO 8601 date-time: date, 'T' or space, hours and minutes, optional seconds
# and fraction, optional zone ('Z' or an offset).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

MICROS_PER_DAY = 86_400_000_000


def iso_instant(text: Column) -> Column:
    """The instant an ISO 8601 date-time denotes, honouring its offset; null otherwise."""
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, each truncated first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.fraction' without trailing zeros when non-zero (session in UTC)."""
    return ts.cast("string")
