"""Column expressions for report dates and weeks."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_compact_date(name: str) -> Column:
    """Parse a string of exactly eight digits as a yyyyMMdd date, returning null if invalid."""
    return expr(rf"""
        CASE WHEN {name} RLIKE r'\A(?!0000)[0-9]{{8}}\z'
             THEN try_cast(
                 concat_ws('-', left({name}, 4), substr({name}, 5, 2), right({name}, 2)) AS date)
        END""")


def has_date_digits(name: str) -> Column:
    """Check whether a file name contains eight consecutive digits."""
    return expr(f"{name} RLIKE '[0-9]{{8}}'")


def extract_file_date(name: str) -> Column:
    """Parse the first eight consecutive digits of a file name as a yyyyMMdd report date."""
    return parse_compact_date(f"regexp_extract({name}, '[0-9]{{8}}', 0)")


def week_start(name: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return expr(f"trunc({name}, 'week')")


def is_in_dates(name: str, dates: Iterable[datetime.date]) -> Column:
    """Build an IN predicate on `dates` that supports partition pruning and file skipping."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
    return expr(f"{name} IN ({literals})" if literals else "false")
