"""Row-level metric transforms: cleaning, ratios, cents conversion and display rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import zeroifnull

from bidloom.functions.numbers import (
    cents,
    cents_to_dollars,
    finite_or_null,
    percent,
    ratio,
    round_half_up,
    total,
)
from bidloom.functions.rules import RATIOS
from bidloom.schema import DOUBLE_COLUMNS, MONEY_METRICS


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every canonical double column."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: finite_or_null(name)
            for name in DOUBLE_COLUMNS
            if name in existing_columns
        }
    )


def zero_missing(rows: DataFrame, *names: str) -> DataFrame:
    """Fill nulls in the given columns with 0."""
    return rows.withColumns({name: zeroifnull(name) for name in names})


def with_ratios(rows: DataFrame, suffix: str = "") -> DataFrame:
    """Add unrounded `ctr`, `cr` and `acos`, each null unless its denominator is positive."""
    return rows.withColumns(
        {name + suffix: ratio(*operands) for name, operands in RATIOS.items()}
    )


def with_display_metrics(rows: DataFrame) -> DataFrame:
    """Add ratios as percentages with one decimal place, then round money columns to the cent."""
    percentages = {
        f"{name}_pct": percent(*operands) for name, operands in RATIOS.items()
    }
    return rows.withColumns(percentages).withColumns(
        {
            name: round_half_up(name, 2 if name in MONEY_METRICS else 1)
            for name in (*MONEY_METRICS, *percentages)
        }
    )


def to_cents(rows: DataFrame, *names: str) -> DataFrame:
    """Convert the given money columns to whole cents for exact addition and subtraction."""
    return rows.withColumns({name: cents(name) for name in names})


def from_cents(rows: DataFrame, *names: str) -> DataFrame:
    """Convert the given columns from cents back to dollars."""
    return rows.withColumns({name: cents_to_dollars(name) for name in names})


def totals(*names: str, prefix: str = "") -> list[Column]:
    """Build sum aggregates for the given columns, treating nulls as 0."""
    return [total(name).alias(prefix + name) for name in names]
