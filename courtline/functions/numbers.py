"""Numeric parsing for feed data. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    expr,
    lit,
    replace,
    substring_index,
    try_divide,
    when,
)

from courtline.functions import ColumnOrName, as_column

MINUS_SIGN = "\u2212"

CLOCK_PATTERN = r"^\d+:\d+\z"
LINE_PATTERN = r"^ *\d+(\.\d+)? *\z"
PRICE_PATTERN = rf"^ *[-+{MINUS_SIGN}]?(?=0*[1-9])\d{{1,6}}(\.0)? *\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), as_column(number))


def normalize_clock_text(minutes: ColumnOrName) -> Column:
    """Playing time without the fraction that the feed leaves in it, as in ``34.000000:30``."""
    return replace(minutes, lit(".000000"))


def minutes_to_decimal(minutes: ColumnOrName) -> Column:
    """Parse ``34:30`` as 34.5 minutes; return null for empty strings, ``DNP`` and the like."""
    clock = normalize_clock_text(minutes)
    mins, secs = (
        substring_index(clock, ":", index).try_cast("double") for index in (1, -1)
    )
    return when(clock.rlike(CLOCK_PATTERN), mins + secs / 60)


def parse_line(text: ColumnOrName) -> Column:
    """Parse a betting line such as ``16.5`` as a double."""
    text = as_column(text)
    return when(text.rlike(LINE_PATTERN), text.try_cast("double"))


def parse_american_odds(text: ColumnOrName) -> Column:
    """Parse American odds such as ``+120`` or ``-110.0`` as an integer. Zero is invalid."""
    odds = replace(text, lit(MINUS_SIGN), lit("-")).try_cast("double").try_cast("int")
    return when(as_column(text).rlike(PRICE_PATTERN), odds)


def exact_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute the ratio of two integers as a percentage, rounded half to even to two decimals."""
    scaled_numerator = as_column(numerator).cast("decimal(19,0)") * 100
    return bround(try_divide(scaled_numerator, denominator), 2).cast("double")


def sql_double(value: float | None) -> str:
    """Format a number as an exact SQL double literal, for expressions over many columns."""
    return "double(null)" if value is None else f"({float(value)!r}d)"


def difference(left_col: str, right_col: str) -> Column:
    """Round ``left_col - right_col`` to nine decimals, so equal means give 0, not float noise."""
    return expr(f"rint((`{left_col}` - `{right_col}`) * 1e9) / 1e9 + 0d")
