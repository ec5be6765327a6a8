"""Conform a table to the canonical schema, handling drift in headers and types.

These transforms take a single DataFrame whose columns are an export's headers, as returned by a
CSV or Parquet reader. To process multiple exports with different headers, see `operators.sheets`.
"""

import datetime
import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    create_map,
    current_date,
    expr,
    lit,
    map_concat,
    map_filter,
)

from bidloom.functions.numbers import (
    finite_or_null,
    parse_count,
    parse_number,
    normalize_numeric_id,
)
from bidloom.schema import COLUMN_TYPES, HEADERS, STORED_TYPES

_HEADER_TO_COLUMN = {name: name for name in STORED_TYPES} | {
    header.lower(): name for name, header in HEADERS.items()
}
_ID_COLUMN_PATTERN = re.compile(r"(?:\A|[ _])id\Z", re.IGNORECASE | re.ASCII)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_headers(table: DataFrame) -> DataFrame:
    """Rename known headers to canonical column names, ignoring case. Headers are not trimmed."""
    names = [_HEADER_TO_COLUMN.get(header.lower(), header) for header in table.columns]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"Several headers name the same column: {', '.join(duplicates)}"
        )
    return table.toDF(*names)


def add_missing_columns(
    table: DataFrame, columns: Iterable[str] = COLUMN_TYPES
) -> DataFrame:
    """Append any missing `columns` as typed nulls."""
    existing_columns = set(table.columns)
    null_exprs = (
        f"cast(NULL AS {STORED_TYPES[name]}) AS {name}"
        for name in columns
        if name not in existing_columns
    )
    return table.selectExpr("*", *null_exprs)


def normalize_id_columns(table: DataFrame) -> DataFrame:
    """Cast known and unknown ID columns to strings, formatting floats as plain digits."""
    return table.withColumns(
        {
            name: (
                normalize_numeric_id(f"string(double({_quote_identifier(name)}))")
                if dtype in ("float", "double")
                else expr(f"string({_quote_identifier(name)})")
            )
            for name, dtype in table.dtypes
            if _ID_COLUMN_PATTERN.search(name)
            and STORED_TYPES.get(name, "string") == "string"
        }
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if target_type == "double":
        return (
            finite_or_null(name)
            if source_type == target_type
            else parse_number(f"string({name})")
        )
    if target_type == "bigint":
        return parse_count(f"string({name})")
    return expr(f"try_cast(string({_quote_identifier(name)}) AS {target_type})")


def cast_columns(table: DataFrame) -> DataFrame:
    """Cast known columns to their stored types and others to string. Invalid values become null."""
    return table.withColumns(
        {
            name: _cast_column(name, source_type, target_type)
            for name, source_type in table.dtypes
            if (target_type := STORED_TYPES.get(name, "string")) != source_type
            or source_type == "double"
        }
    )


def with_report_date(table: DataFrame, date: datetime.date | None = None) -> DataFrame:
    """Set `report_date` to `date` (today by default), overwriting any existing values."""
    return table.withColumn("report_date", lit(date) if date else current_date())


def conform_table(table: DataFrame) -> DataFrame:
    """Return the canonical columns, typed and in schema order, followed by any extra columns.

    This operation is idempotent.
    """
    typed_df = add_missing_columns(
        cast_columns(normalize_id_columns(normalize_headers(table)))
    )
    extra_columns = (
        _quote_identifier(name) for name in typed_df.columns if name not in COLUMN_TYPES
    )
    return typed_df.selectExpr(*COLUMN_TYPES, *extra_columns)


def pack_unknown_columns(table: DataFrame) -> DataFrame:
    """Move a conformed table's unknown columns into the `extra` map to match the history schema."""
    unknown_columns = [name for name in table.columns if name not in STORED_TYPES]
    if not unknown_columns:
        return table
    column_map = create_map(
        *(
            arg
            for name in unknown_columns
            for arg in (lit(name.lower()), _quote_identifier(name))
        )
    )
    non_null_map = map_filter(column_map, lambda _, value: value.isNotNull())
    extra = map_concat(expr("coalesce(extra, map())"), non_null_map)
    return (
        add_missing_columns(table, ["extra"])
        .withColumn("extra", extra)
        .drop(*unknown_columns)
    )


def union_snapshots(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, conforming each first to avoid type conflicts."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True),
        map(conform_table, tables),
    )
