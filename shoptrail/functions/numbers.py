"""Column expressions for parsing amounts and counts from unvalidated text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?\d+)?"


def amount(text: Column) -> Column:
    """Parse a double, allowing a sign, decimal point, exponent and surrounding spaces.

    ``NaN`` and ``Infinity`` are accepted; invalid values such as ``12,45`` and ``$8`` become null.
    """
    is_valid = text.rlike(rf"^ *(?:{NUMBER_PATTERN}|NaN|[+-]?Infinity) *\z")
    return when(is_valid, text.try_cast("double"))


def item_count(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero; return null if invalid or on 32-bit overflow.

    The fraction is stripped from the string because casting through a double could round
    ``2.99999999999999999`` up to 3.
    """
    integer_part = regexp_replace(text, r"^ *([+-]?)(\d*).*", r"$1\0$2")
    return when(text.rlike(rf"^ *{DECIMAL_PATTERN} *\z"), integer_part.try_cast("int"))


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(column) if isinstance(column, str) else column
    return when(F.abs(value) < float("inf"), value)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
