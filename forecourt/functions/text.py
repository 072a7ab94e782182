"""String cleaning that handles all Unicode whitespace.

Spark's built-in ``trim`` only removes ASCII spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName, SqlExpressionRule, as_column

# Placeholder for nulls in surrogate keys. Changing it would invalidate existing keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


@SqlExpressionRule
def trimmed(text: str) -> str:
    """Remove leading and trailing whitespace."""
    # Most strings need no trimming, and checking both ends is cheaper than a regex replace.
    stripped = rf"regexp_replace({text}, r'(?U)\A\s++|(?<!\s)\s++\z', '')"
    return rf"if({text} RLIKE r'(?sU)\A(?!\s).*+(?<!\s)', {text}, {stripped})"


@SqlExpressionRule
def blank_to_null(text: str) -> str:
    """Convert empty or whitespace-only strings to null, leaving other values unchanged."""
    # Fast path: skip the regex, as most strings are empty or start with a visible ASCII character.
    starts_with_visible_ascii = f"{text} >= '!' AND {text} < '~'"
    return rf"if({starts_with_visible_ascii} OR {text} != '' AND {text} RLIKE r'(?U)\S', {text}, NULL)"


@SqlExpressionRule
def code(text: str) -> str:
    """Trim and uppercase a string."""
    return f"upper({trimmed.sql(text)})"


@SqlExpressionRule
def label(text: str) -> str:
    """Trim and uppercase a string, returning null if it is blank."""
    return f"nvl2({blank_to_null.sql(text)}, {code.sql(text)}, NULL)"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the hex MD5 of the hyphen-joined column values. Never null; column order matters."""
    parts = [
        F.coalesce(as_column(col).cast("string"), F.lit(NULL_KEY_PART))
        for col in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
