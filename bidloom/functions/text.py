"""String helpers for tokenizing keywords and validating ID and amount formats."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr

DIGITS_PATTERN = r"\A[0-9]+\z"
AMOUNT_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as escaped, comma-separated SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def is_one_of(name: str, values: Iterable[str]) -> Column:
    """Check whether a string exactly matches one of `values`. Nulls propagate."""
    literals = to_sql_literals(values)
    return expr(f"{name} IN ({literals})" if literals else "false")


def is_digits(name: str) -> Column:
    """Check whether a string contains only ASCII digits. Nulls propagate."""
    return expr(f"{name} RLIKE r'{DIGITS_PATTERN}'")


def is_amount(name: str) -> Column:
    """Check whether a string is digits with an optional fractional part. Nulls propagate."""
    return expr(f"{name} RLIKE r'{AMOUNT_PATTERN}'")


def trim_to_null(name: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({name}), '')")


def words(name: str) -> Column:
    """Lowercase a string and tokenize it on Unicode whitespace."""
    return expr(rf"regexp_extract_all(lower({name}), r'\P{{IsWhite_Space}}+', 0)")


def phrase(name: str) -> Column:
    """Join a string's lowercase tokens with single spaces; empty if there are no tokens."""
    return array_join(words(name), " ")
