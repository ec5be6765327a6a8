"""Numeric expressions for dirty metrics: parsing, safe division and exact currency arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# An optionally signed decimal with an optional exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null, since Spark compares them as extreme values."""
    return expr(f"CASE WHEN abs({name}) < double('inf') THEN {name} END")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return expr(f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} END")


def percent(numerator: str, denominator: str) -> Column:
    """Return `ratio` as an unrounded percentage."""
    return ratio(f"double({numerator}) * 100", denominator)


def _scale_and_round_sql(name: str, decimals: int) -> str:
    """Build SQL that scales a value by 10^decimals and rounds it half away from zero.

    Ties are detected at eight decimal places, so 1.005, stored in a double as 1.00499999...,
    rounds up. This avoids Spark's `round`, which allocates a BigDecimal for every value.
    """
    scale = 10**decimals
    rounding_offset = 0.5 + 0.5e-8 * scale
    return f"""
        CASE WHEN abs({name}) < 1e15
             THEN signum({name}) * floor(abs({name}) * {scale} + {rounding_offset}D) + 0D
             WHEN abs({name}) < double('inf') THEN {name} * {scale} END"""


def round_half_up(name: str, decimals: int) -> Column:
    """Round half away from zero, returning null for non-finite values."""
    return expr(f"{_scale_and_round_sql(name, decimals)} / {10**decimals}")


def cents(name: str) -> Column:
    """Convert an amount to whole cents, returning null for non-finite values.

    Cents are integer-valued doubles, so sums are exact and order-independent up to 2^53, and an
    extreme outlier cannot overflow and fail the job.
    """
    return expr(_scale_and_round_sql(name, 2))


def cents_to_dollars(name: str) -> Column:
    """Convert cents to dollars."""
    return expr(f"{name} / 100")


def total(name: str) -> Column:
    """Sum a column, treating nulls as 0. A 64-bit overflow returns null for that group only."""
    return expr(f"try_sum(coalesce({name}, 0))")


def parse_number(name: str) -> Column:
    """Parse a string as a finite double. Values such as `1,200`, `$5` and `nan` become null."""
    return expr(f"""
        CASE WHEN {name} RLIKE r'{NUMBER_PATTERN}' AND abs(double({name})) < double('inf')
             THEN double({name}) END""")


def parse_count(name: str) -> Column:
    """Parse a string as a bigint, rounding half away from zero; null if invalid or out of range.

    Values near zero are handled first, since a decimal cast would fully expand `1e-999999999`.
    """
    return expr(rf"""
        CASE WHEN {name} RLIKE r'\A[0-9]{{1,18}}\z' THEN bigint({name})
             WHEN {name} RLIKE r'{NUMBER_PATTERN}'
             THEN CASE WHEN abs(double({name})) < 0.25 THEN 0
                       WHEN abs(double({name})) < 1e19
                       THEN try_cast(try_cast({name} AS decimal(20, 0)) AS bigint) END
        END""")


def normalize_numeric_id(raw_id: Column | str) -> Column:
    """Convert an ID that a spreadsheet coerced to a float back to digits: `2.7E+3` to `2700`.

    Returns null if the value is not numeric or does not fit in 64 bits.
    """
    raw_id = expr(raw_id) if isinstance(raw_id, str) else raw_id
    numeric_id = raw_id.cast("double")
    is_valid = raw_id.rlike(NUMBER_PATTERN) & (numeric_id < 2.0**63)
    return when(is_valid, numeric_id.try_cast("bigint").cast("string"))
