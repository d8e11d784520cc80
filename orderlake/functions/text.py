"""Checks and conversions for text fields of the raw sales file."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def trimmed(text: Column) -> Column:
    """Text with surrounding white space removed; case and Unicode form are kept."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def present(text: Column) -> Column:
    """True when the trimmed text is neither null nor empty."""
    return F.coalesce(F.length(text) > 0, F.lit(False))


def as_long(text: Column) -> Column:
    """A whole number as bigint; null when it is not one or does not fit."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    """An integer written without separators as int; null otherwise."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def as_money(text: Column) -> Column:
    """A plain decimal as double; null for text such as 'N/A' or '1,593'."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def as_calendar_date(text: Column) -> Column:
    """A real calendar date written month/day/year; null for other forms or impossible dates."""
    return F.when(text.rlike(MONTH_DAY_YEAR), F.try_to_date(text, "M/d/yyyy"))
