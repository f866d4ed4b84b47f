"""Numeric parsing, division and formatting helpers.

Spark's casts accept values that are invalid in sensor data (``NaN``, ``inf``, ``1d``,
hexadecimal), so strings are validated against a decimal pattern before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction and exponent; surrounding spaces are ignored.
_NUMBER = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_NUMBER_WITHOUT_EXPONENT = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_PARTS = r"([+-]?[0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < math.inf), number)


def parse_bigint(text: Column) -> Column:
    """Parse ``text`` as a bigint, truncating toward zero. Return null if invalid or out of range.

    The result is never cast from a double, which avoids rounding up and precision loss above 2**53.
    """
    magnitude = F.abs(parse_double(text))
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _PARTS, group) for group in (1, 2, 3)
    )
    shifted = F.rpad(
        F.concat(integer_part, fraction),
        F.length(integer_part) + exponent.try_cast("int"),
        "0",
    )
    return (
        F.when(
            text.rlike(_NUMBER_WITHOUT_EXPONENT),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(magnitude < 1, F.lit(0))
        .when(magnitude == 1, F.zeroifnull(shifted.try_cast("bigint")))
        .when(magnitude < 1e19, shifted.try_cast("bigint"))
    )


def floor_to(number: Column | str, step: int) -> Column:
    """Round the integer ``number`` down to the nearest multiple of ``step``."""
    number = as_column(number)
    return number - F.pmod(number, F.lit(step))


def floor_div(number: Column | str, divisor: int) -> Column:
    """Floor-divide ``number`` by ``divisor``. The result is exact over the full bigint range."""
    return F.call_function("div", floor_to(number, divisor), F.lit(divisor))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def format_decimals(number: Column | str, places: int) -> Column:
    """Format ``number`` to ``places`` decimals, rounding the exact binary value half to even."""
    return F.call_function(
        "format_number", as_column(number), F.lit("0." + "0" * places)
    )
