"""Column expressions to clean ASINs, parse feed numbers, and normalize or format text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, with no whitespace.
INTEGER = r"\A[+-]?[0-9]+\z"
# Captures the sign, mantissa and exponent. Allows leading and trailing whitespace.
DECIMAL_NUMBER = r"\A\s*([+-]?)([0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE]([+-]?[0-9]+))?\s*\z"
MAX_AMOUNT_DIGITS = 30
PLAIN_AMOUNT = rf"\A[0-9]{{1,{MAX_AMOUNT_DIGITS}}}\z"

# Matches any character outside the ranges that XML 1.0 allows.
INVALID_XML_CHARS = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
# Escape the ampersand first, because the other escape sequences contain one.
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def clean_asin(asin: Column | str = "asin") -> Column:
    """Strip the trailing spaces that fixed-width systems add to an ASIN."""
    return F.rtrim(asin)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer; null if invalid. Unlike a cast, rejects ``' 1'`` and ``'1.0'``."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse the integer part of a decimal number below 10^30; null if invalid or out of range.

    Plain digits are cast directly. Other formats are truncated as strings, because a cast would
    round ``1299.999...`` up to 1300.
    """
    sign, mantissa, exponent = (
        F.regexp_extract(text, DECIMAL_NUMBER, idx) for idx in (1, 2, 3)
    )
    digits = F.regexp_replace(mantissa, r"\A[0.]+|\.", "")
    scale = F.length(F.regexp_extract(mantissa, r"\.(.*)", 1))
    width = (
        F.length(digits)
        - scale
        + F.when(exponent == "", 0).otherwise(exponent.cast("double"))
    )
    integer_part = (
        F.when(text.rlike(PLAIN_AMOUNT), text)
        .when(mantissa == "", None)
        .when((digits == "") | (width <= 0), "0")
        .when(
            width <= MAX_AMOUNT_DIGITS,
            F.concat(sign, F.rpad(digits, width.cast("int"), "0")),
        )
    )
    return integer_part.cast(f"decimal({MAX_AMOUNT_DIGITS},0)")


def number_error(text: Column, parsed: Column) -> Column:
    """Return an error code if ``text`` is missing or failed to parse, otherwise null."""
    return F.when(text.isNull(), "missing_field").when(parsed.isNull(), "bad_number")


def format_without_exponent(number: Column) -> Column:
    """Format a float without scientific notation: ``1.5E10`` becomes ``15000000000``."""
    text = number.cast("string")
    sign, leading_digit, fraction, exponent = (
        F.regexp_extract(text, r"(-?)(\d)\.(\d*?)0*E(-?\d+)", idx)
        for idx in (1, 2, 3, 4)
    )
    digits = F.concat(leading_digit, fraction)
    point_pos = exponent.try_cast("int") + 1
    expanded = (
        F.when(
            point_pos <= 0, F.concat(F.rpad(F.lit("0."), 2 - point_pos, "0"), digits)
        )
        .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), point_pos + 1, 0))
    )
    return F.coalesce(F.concat(sign, expanded), text)


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, and collapse repeated spaces."""
    return F.regexp_replace(lower_and_trim(text), " +", " ")


def xml_escape(text: Column) -> Column:
    """Escape text as XML character data, replacing invalid XML characters with U+FFFD."""
    text = F.regexp_replace(text, INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    for character, escape in XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text
