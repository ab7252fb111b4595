"""Scalar column expressions shared by the operators.

All helpers return ``Column`` expressions over Spark built-ins, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by safe_key: Unicode letters and numbers; everything else
# becomes one underscore per character.
SAFE_KEY_PATTERN = r"[^\p{L}\p{N}]"

# Integer text: optional minus, ASCII digits, optionally a point and zeros.
INTEGER_TEXT_PATTERN = r"^(-?[0-9]+)(\.0+)?$"

# Accepted date layouts of the text feed.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def nz(col: Column) -> Column:
    """Replace a zero divisor by 1, keeping NULL as NULL."""
    return F.when(col == 0, F.lit(1)).otherwise(col)


def month_start(col: Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(col, "month")


def sum_or_zero(col: Column) -> Column:
    """Sum where NULL adds nothing and an all-NULL group sums to 0."""
    return F.coalesce(F.sum(col), F.lit(0))


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality where two NULLs are equal and NULL against a value is not."""
    return left.eqNullSafe(right)


def safe_key(col: Column) -> Column:
    """File-safe key: every non letter/number character becomes ``_``."""
    return F.regexp_replace(col, SAFE_KEY_PATTERN, "_")


def trimmed(col: Column) -> Column:
    """Text with leading and trailing white space (spaces, tabs) removed."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_integer_text(col: Column, type_name: str = "bigint") -> Column:
    """Parse loosely formatted integer text; anything unreadable is NULL.

    Accepts surrounding white space, a leading minus and a fraction made only
    of zeros (``'1230.0'``).  Separators, words, other fractions and values out
    of the target type's range give NULL.
    """
    text = trimmed(col)
    digits = F.regexp_extract(text, INTEGER_TEXT_PATTERN, 1)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), digits.try_cast(type_name))


def parse_date_text(col: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``DD/MM/YYYY`` text naming a real calendar day.

    Impossible days (``2024-02-30``), year zero and any other layout give NULL.
    """
    text = trimmed(col)
    parsed = (F.when(text.rlike(ISO_DATE_PATTERN),
                     F.try_to_date(text, "yyyy-MM-dd"))
              .when(text.rlike(DMY_DATE_PATTERN),
                    F.try_to_date(text, "dd/MM/yyyy")))
    return F.when(F.year(parsed) >= 1, parsed)


def is_blank(col: Column) -> Column:
    """True for NULL or text that is empty after trimming white space."""
    return col.isNull() | (trimmed(col) == "")


def arrival_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def whole_number_text(col: Column) -> Column:
    """Value rounded half to even, comma thousands separators, no decimals."""
    return F.format_number(col, 0)
