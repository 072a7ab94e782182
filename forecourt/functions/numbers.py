"""ID and number parsing, and exact price arithmetic.

Spark's casts accept values that are invalid in the source format (``1f``, ``NaN``, non-ASCII
digits) and do not trim all of its whitespace, so numbers are first extracted with a regex.
The functions behave the same whether ANSI mode is on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName, SqlExpressionRule, as_column
from forecourt.schemas import MEASURE_TYPE

_INTEGER = r"[+-]?+[0-9]++"
# This also matches strings with no digits, but the cast rejects those.
_MANTISSA = r"[+-]?+[0-9]*+[.,]?+[0-9]*+"
_NUMBER = rf"{_MANTISSA}(?:[eE]{_INTEGER})?+"

_BILLION = 10**MEASURE_TYPE.scale


def _matches_exactly(text: str, pattern: str) -> str:
    """Build a SQL predicate for a full match without trimming, which is the common case."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _trim_and_match(text: str, pattern: str) -> str:
    """Build SQL that returns the trimmed string on a full match, or an empty string otherwise."""
    return rf"regexp_extract({text}, r'(?U)\A\s*+({pattern})\s*+\z')"


def _extract_full_match(text: str, pattern: str) -> str:
    return f"if({_matches_exactly(text, pattern)}, {text}, {_trim_and_match(text, pattern)})"


def _normalize_decimal_separator(text: str) -> str:
    return f"replace({text}, ',', '.')"


@SqlExpressionRule
def readable_id(text: str) -> str:
    """Parse an ID as a bigint (``007`` becomes 7), returning null if it is malformed."""
    return f"try_cast({_extract_full_match(text, _INTEGER)} AS BIGINT)"


@SqlExpressionRule
def strict_id(text: str) -> str:
    """Parse an ID as a bigint, failing the job if it is malformed. Nulls are preserved."""
    error_expr = f"raise_error(concat('Malformed {text}: ', quote({text})))"
    return f"coalesce({readable_id.sql(text)}, nvl2({text}, {error_expr}, NULL))"


@SqlExpressionRule
def measure(text: str) -> str:
    """Parse a number with a decimal comma or dot to 9 places; null if invalid or on overflow."""
    number = _normalize_decimal_separator(_trim_and_match(text, _NUMBER))
    # Casting to decimal would expand a huge exponent in full. Casting to double first is a cheap
    # way to tell whether the value rounds to 0, may fit, or overflows.
    bucket = f"width_bucket(abs(try_cast({number} AS DOUBLE)), 1e-10, 1e30, 1)"
    bounded = f"elt(int({bucket}) + 1, '0', {number}, NULL)"
    cleaned = f"if({_matches_exactly(text, _MANTISSA)}, {_normalize_decimal_separator(text)}, {bounded})"
    return f"try_cast({cleaned} AS {MEASURE_TYPE.simpleString()})"


@SqlExpressionRule
def coordinate(text: str) -> str:
    """Parse a number with a decimal comma or dot as a double, returning null if it is invalid."""
    return f"try_cast({_normalize_decimal_separator(_extract_full_match(text, _NUMBER))} AS DOUBLE)"


def to_billionths(price: ColumnOrName) -> Column:
    """Convert a price to an integer number of billionths.

    Spark rounds the difference of two ``decimal(38,9)`` values to 8 decimal places. Subtracting
    two positive prices in billionths is exact at any magnitude.
    """
    price = as_column(price)
    fraction = (F.pmod(price, F.lit(1)) * _BILLION).cast("decimal(9,0)")
    return F.floor(price) * _BILLION + fraction


def abs_price_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact absolute difference between two positive prices, in billionths."""
    return F.abs(to_billionths(left) - to_billionths(right))


def from_billionths(amount: Column) -> Column:
    """Convert an amount in billionths back to its original unit, as a double."""
    return amount.cast("double") / _BILLION


def mean_as_double(price: ColumnOrName) -> Column:
    """Compute the unweighted mean as a double to avoid decimal overflow."""
    return F.avg(as_column(price).cast("double"))


def magnitude_bucket(price: ColumnOrName) -> Column:
    """Assign a positive double to a bucket spanning a factor of 256. Realistic prices map to 0.

    Subtracting an extreme outlier from a sum would leave only floating-point error in place of the
    other values, so leave-one-out sums are kept per bucket.
    """
    return F.floor(F.log2(price) / 8 + 0.5)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
