"""Strict casts from published text: blank and malformed values become null, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by base-10 digits, nothing else (no spaces, no decimal point).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number such as 550.00 or -.5 (no exponent, no spaces).
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A calendar date written YYYY-MM-DD.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_int(text: Column) -> Column:
    """Integer when the text is a signed base-10 number that fits 32 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def is_int_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull()


def strict_flag(text: Column) -> Column:
    """True for exactly "1", false for exactly "0", null for anything else."""
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def strict_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def strict_date(text: Column) -> Column:
    """A date from YYYY-MM-DD text; other text and impossible dates give null."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def flag_is_true(text: Column) -> Column:
    """Null-safe test for the published flag value "1"."""
    return F.coalesce(text == "1", F.lit(False))
