"""Parsers for the money, date and identifier formats used in exports.

Each parser converts a string column to a typed column. Malformed values return null and never
raise, regardless of the session's ANSI setting. Formats are declared per column and never
inferred, since `12.50` is 12.50 in one export and 1250.00 in another.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.money import MONEY

FieldParser = Callable[[Column], Column]

_TRIM_PATTERN = r"(?s)\A\p{IsWhite_Space}*+(.*\P{IsWhite_Space})?"
_DOT_MONEY = r"\A *[+-]?[0-9]{1,12}(?:\.[0-9]+)? *\z"
_DAY_FIRST_DATE = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?:19|20|21)[0-9]{2} *\z"
_PLAIN_INTEGER = r"\A[1-9][0-9]*+\z"
_INTEGER = r"\A *(?>0*([0-9]+))(?:\.[0-9]+)? *\z"
_INTEGER_BELOW_1000 = r"\A *0*([0-9]{1,3})(?:\.[0-9]+)? *\z"
_ZERO_PADDED_INTEGER = r"\A(?>0+([0-9]+))\z"


def strip_white_space(text: Column) -> Column:
    """Trim all Unicode whitespace; `trim` alone misses tabs and non-breaking spaces."""
    return F.regexp_extract(text, _TRIM_PATTERN, 1)


def plain_text(text: Column) -> Column:
    """Return the text unchanged."""
    return text


def dot_money(text: Column) -> Column:
    """Parse an amount like `1234.56`, rounding to cents with ties away from zero."""
    return F.when(text.rlike(_DOT_MONEY), text.cast(MONEY))


def comma_money(text: Column) -> Column:
    """Parse an amount like `1234,56` or `1234.56`, without thousands separators."""
    return dot_money(F.replace(text, F.lit(","), F.lit(".")))


def br_money(text: Column) -> Column:
    """Parse a Brazilian amount like `1.234,56`, treating every dot as a thousands separator."""
    return comma_money(F.replace(text, F.lit("."), F.lit("")))


def day_first_date(text: Column) -> Column:
    """Parse a date like `31/5/2020`, accepting only valid dates from 1900 to 2199."""
    # A cast from year-month-day is several times faster than a formatter, and does not depend on
    # the session's parser policy.
    trimmed = F.trim(text)
    day = F.substring_index(trimmed, "/", 1)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    year = F.substring_index(trimmed, "/", -1)
    return F.when(
        text.rlike(_DAY_FIRST_DATE), F.concat_ws("-", year, month, day).try_cast("date")
    )


def integer_id(text: Column) -> Column:
    """Normalize an ID that a spreadsheet formatted as a number: `007.0` becomes `7`."""
    digits = F.nullif(F.regexp_extract(text, _INTEGER, 1), F.lit(""))
    return F.when(text.rlike(_PLAIN_INTEGER), text).otherwise(digits)


def small_count(text: Column) -> Column:
    """Parse a non-negative integer below 1000 in the format accepted by `integer_id`."""
    return F.regexp_extract(text, _INTEGER_BELOW_1000, 1).try_cast("int")


def text_id(text: Column) -> Column:
    """Strip leading zeros from all-digit IDs, leaving other values unchanged."""
    unpadded = F.regexp_replace(text, _ZERO_PADDED_INTEGER, "$1")
    return F.when(text.startswith("0"), unpadded).otherwise(text)


MONEY_PARSERS = (dot_money, comma_money, br_money)
TEXT_PARSERS = (plain_text, text_id)
