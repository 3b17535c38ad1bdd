"""Normalize keys and parse numbers from raw strings, returning null for invalid values.

Parsing dominates the cost of every job that reads raw text, so each parser tries a fast path that handles nearly all
values and falls back to trimming or a regex only for the rest.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDED_DECIMAL = (
    r"(?U)\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)

# A number with fewer digits than this and no exponent cannot overflow a double.
_SAFE_DIGITS = 300


def normalize_key(cell: Column) -> Column:
    """Trim Unicode whitespace and convert to uppercase. Blank keys become null."""
    text = cell.cast("string")
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_visible_ascii_ends = (
        (text >= "!") & (text < "~") & last_byte.between(b"!", b"~")
    )
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.upper(F.when(has_visible_ascii_ends, text).when(trimmed != "", trimmed))


def strip_thousands(cell: Column) -> Column:
    """Remove all commas, such as the thousands separator in ``1,204.5``."""
    return F.replace(cell.cast("string"), F.lit(","), F.lit(""))


def to_number(cell: Column) -> Column:
    """Parse a finite decimal with optional sign, decimal point, exponent and padding. Return null for anything else.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``NaN``. The fast path rejects these by appending an
    exponent, after which only plain decimals cast successfully.
    """
    text = cell.cast("string")
    is_short_and_unpadded = (text >= "+") & (F.octet_length(text) < _SAFE_DIGITS)
    fast_path_value = F.when(
        is_short_and_unpadded, F.concat(text, F.lit("e0")).try_cast("double")
    )
    return F.coalesce(fast_path_value, finite_or_null(_extract_decimal(text)))


def to_int(cell: Column, strict: bool = False) -> Column:
    """Parse a number and truncate it to INT, or null on overflow. With ``strict``, fractional values fail the job."""
    text = cell.cast("string")
    # A cast ignores trailing control characters; appending a digit makes it reject them.
    times_ten = F.when(
        text.between("0", ":") & ~text.contains("."),
        F.concat(text, F.lit("0")).try_cast("int"),
    )
    number = _extract_decimal(text)
    if strict:
        error_message = F.concat(F.lit("Expected a whole number but found "), text)
        number = F.when(
            nan_to_null(number % 1) != 0, F.raise_error(error_message)
        ).otherwise(number)
    return F.coalesce(times_ten / 10, number).try_cast("int")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Uses modulo infinity so the input is evaluated only once."""
    return nan_to_null(number % math.inf)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def _extract_decimal(text: Column) -> Column:
    return F.regexp_extract(text, _PADDED_DECIMAL, 1).try_cast("double")
