"""Typed values from text, calendar parts and small arithmetic rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, optional decimal point followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A strict calendar date: four-digit year, two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A live-event date: four-digit year, one- or two-digit month and day.
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A time of day written hhmm.
CLOCK_PATTERN = r"^(?:[01][0-9]|2[0-3])[0-5][0-9]\z"
# Day numbers count from this date.
DAY_NUMBER_EPOCH = "1900-01-01"


def is_number(text: Column) -> Column:
    """True when the text is a plain decimal number (NULL for NULL)."""
    return text.rlike(NUMBER_PATTERN)


def is_bad_number(text: Column) -> Column:
    """True when a field holds something that is neither empty nor a number."""
    return text.isNotNull() & ~is_number(text)


def to_float(text: Column) -> Column:
    """32-bit float of a number field; NULL for empty or malformed text."""
    return F.when(is_number(text), text.try_cast("float"))


def to_flag(text: Column) -> Column:
    """Integer of a number field, truncated toward zero (``1.00`` gives 1)."""
    return F.when(is_number(text), text.try_cast("double").try_cast("int"))


def parse_strict_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else NULL."""
    return F.when(text.rlike(STRICT_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_loose_date(text: Column) -> Column:
    """A real calendar date written year-month-day with 1- or 2-digit month and day."""
    return F.when(text.rlike(LOOSE_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, month, day of month and day of week (Sunday = 1) of a date."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "dayofmonth": F.dayofmonth(date),
        "dayofweek": F.dayofweek(date),
    }


def delay_flag(delay: Column) -> Column:
    """1 when late (delay > 0), 0 when not, NULL when unknown."""
    return (delay > 0).cast("int")


def percentage(part: Column, whole: Column) -> Column:
    """part / whole * 100, dividing first; NULL for an empty whole."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def day_number(date: Column) -> Column:
    """Days since 1900-01-01."""
    return F.datediff(date, F.lit(DAY_NUMBER_EPOCH).cast("date"))


def finite_or_null(value: Column) -> Column:
    """NULL for NaN and infinite floats, which no message field may carry."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of a time written ``hhmm``; ``2400`` is 0, anything malformed NULL."""
    return clock_hour(text) * 60 + F.substring(text, 3, 2).try_cast("int")


def clock_hour(text: Column) -> Column:
    """Hour (0 to 23) of a time written ``hhmm``; ``2400`` is midnight, anything else NULL."""
    return F.when(text == "2400", 0).when(text.rlike(CLOCK_PATTERN), F.substring(text, 1, 2).cast("int"))
