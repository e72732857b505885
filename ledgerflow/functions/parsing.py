"""Strict typing of raw text fields.

Each function returns a Column that is the typed value when the text has exactly the expected
layout and NULL otherwise, so bad input never fails a job or turns into a wrong value (Spark's
plain casts would trim blanks, accept ``3.0`` for an integer, or shift local times).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for the landing fields (``\z`` is the very end; ``$`` would allow a line feed).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Seconds stop at 59: Spark would roll a 60th second into the next minute.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A day written yyyy-MM-dd at the start of the text, followed by its end, a blank or 'T'.
LEADING_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(\z| |T)"


def strict_int(col: Column) -> Column:
    """Optional sign and digits only, within 32-bit range, else NULL."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def strict_double(col: Column) -> Column:
    """Optional sign, digits, optional point with digits, optional exponent, else NULL."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def strict_timestamp_ntz(col: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else NULL.  The result has
    no time zone, so no session setting can shift it."""
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def leading_day(col: Column) -> Column:
    """The calendar date written at the very start of the text (see ``LEADING_DAY``), NULL
    when absent or not a real date."""
    day = F.regexp_extract(col, LEADING_DAY, 1)
    return F.when(col.rlike(LEADING_DAY), F.try_to_date(day, "yyyy-MM-dd"))


def parse_dates(col: Column, strict: bool = True) -> Column:
    """``yyyy-MM-dd`` text as a date.  Strict: an unreadable non-NULL value fails the job with
    its text in the message.  Otherwise unreadable values become NULL."""
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    if not strict:
        return parsed
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable date: "), col)).cast("date")
                  ).otherwise(parsed)
