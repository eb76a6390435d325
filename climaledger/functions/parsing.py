"""Typed values from raw text: numbers with either decimal mark, sentinels, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climaledger.functions.text import col_of

# A readable measure: optional sign, digits, optionally one decimal mark
# ('.' or ',') followed by digits.  Everything else is unreadable.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.,][0-9]+)?$"

# Value the station files use for "not measured".
MISSING_SENTINEL = -999.0


def is_number_text(c: Column | str) -> Column:
    return col_of(c).rlike(NUMBER_PATTERN)


def lenient_number(c: Column | str) -> Column:
    """Text to double; unreadable text (empty, 'NaN', '1d', ...) becomes null.

    The pattern guard runs before the cast, so Spark's own lenient parsing of
    'NaN', 'Infinity' or '1d' never sees the value.
    """
    c = col_of(c)
    return F.when(is_number_text(c), F.replace(c, F.lit(","), F.lit(".")).cast("double"))


def readable_number(c: Column | str) -> Column:
    """Like lenient_number, for text already known to be a number or empty."""
    c = col_of(c)
    return F.when(c != F.lit(""), F.replace(c, F.lit(","), F.lit(".")).try_cast("double"))


def null_sentinel(c: Column | str, sentinel: float = MISSING_SENTINEL) -> Column:
    """Null where the value equals the missing-value sentinel."""
    c = col_of(c)
    return F.when(c != F.lit(sentinel), c)


def measure_value(c: Column | str) -> Column:
    """Raw station-file text to a measure: spaces removed, lenient, -999 null."""
    return null_sentinel(lenient_number(F.replace(col_of(c), F.lit(" "), F.lit(""))))


def strict_decimal_comma(c: Column | str, missing_token: str = "...",
                         what: str = "value") -> Column:
    """Decimal-comma text to double; the missing token gives null, other junk fails.

    Thousands separators ('1.234,5') and free text raise an error instead of
    silently becoming null, so a broken export cannot pass unnoticed.
    """
    c = col_of(c)
    return (F.when(c == F.lit(missing_token), F.lit(None).cast("double"))
            .when(c.rlike(r"^[+-]?[0-9]+(,[0-9]+)?$"),
                  F.replace(c, F.lit(","), F.lit(".")).cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "),
                                              F.coalesce(c, F.lit("NULL")))).cast("double")))


def compact_date(c: Column | str) -> Column:
    """'19940101' (spaces ignored) to a date; anything unparsable is an error."""
    text = F.replace(col_of(c), F.lit(" "), F.lit(""))
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(parsed.isNotNull() | text.isNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparsable day: "), text)).cast("date"))


def try_compact_date(c: Column | str) -> Column:
    """Like compact_date, but null instead of an error."""
    return F.try_to_date(F.replace(col_of(c), F.lit(" "), F.lit("")), "yyyyMMdd")


def month_code(c: Column | str) -> Column:
    """Month number from the last two characters of a code like 'MONAT07'.

    A code that does not end in 01..12 is an error.
    """
    c = col_of(c)
    tail = F.right(c, F.lit(2))
    month = F.when(tail.rlike(r"^(0[1-9]|1[0-2])$"), tail.cast("int"))
    return F.when(month.isNotNull(), month).otherwise(
        F.raise_error(F.concat(F.lit("bad month code: "), F.coalesce(c, F.lit("NULL")))).cast("int"))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month from a year text/number and a month number."""
    return F.make_date(col_of(year).cast("int"), col_of(month).cast("int"), F.lit(1))


def dotted_date(c: Column | str) -> Column:
    """'6.4.2020' or '06.04.2020' to a date; invalid dates become null."""
    return F.try_to_date(col_of(c), "d.M.yyyy")
