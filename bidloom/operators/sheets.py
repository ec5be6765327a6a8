"""Batch processing of raw export sheets with varying headers.

The input is two tables. `files_df` has one row per sheet: `sheet_id`, `account_id`,
`file_name`, `arrived_at` and `headers`, an array of (name, kind). `rows_df` has `sheet_id`,
`source_row` and `cells`, an array of strings in header order, with each row present exactly once.

Headers are resolved to column indexes once per sheet, so each row only needs array lookups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    inline,
    lower,
    map_filter,
    map_from_arrays,
    transform,
    when,
)

from bidloom.functions.dates import extract_file_date
from bidloom.functions.numbers import parse_count, parse_number, normalize_numeric_id
from bidloom.functions.text import to_sql_literals
from bidloom.operators.joins import lookup
from bidloom.operators.ordering import first_per_key, top_n_per_key
from bidloom.schema import (
    COLUMN_TYPES,
    EXPORT_COLUMNS,
    HEADERS,
    ID_COLUMNS,
    METRICS,
    SNAPSHOT_KEY,
)

# Matches the lowercase header of any ID column, canonical or not. Valid in both Java and Python.
ID_HEADER_PATTERN = r"(?s)(?:\A| )id(?!.)"

DUPLICATE_HEADER_REASON = "two headers are equal ignoring case"

_CANONICAL_HEADERS_SQL = (
    f"array({to_sql_literals(header.lower() for header in HEADERS.values())})"
)
_PARSERS = {"double": parse_number, "bigint": parse_count}


def with_sheet_metadata(files_df: DataFrame) -> DataFrame:
    """Add lowercase header `names`, `has_clash` (duplicate headers) and `report_date` if absent."""
    if "report_date" not in files_df.columns:
        files_df = files_df.withColumn("report_date", extract_file_date("file_name"))
    return files_df.withColumn(
        "names", expr("transform(headers, h -> lower(h.name))")
    ).withColumn(
        "has_clash",
        expr("size(array_distinct(array_compact(names))) < size(array_compact(names))"),
    )


def get_latest_valid_sheets(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return the latest-arriving non-empty sheet with unique headers for each account and date."""
    row_counts_df = rows_df.groupBy("sheet_id").agg(
        expr("count(DISTINCT source_row) AS n_rows")
    )
    valid_df = (
        with_sheet_metadata(files_df)
        .filter("report_date IS NOT NULL AND NOT has_clash")
        .join(row_counts_df, "sheet_id")
    )
    return first_per_key(valid_df, SNAPSHOT_KEY, [desc("arrived_at"), desc("sheet_id")])


def find_sheets_with_duplicate_headers(files_df: DataFrame) -> DataFrame:
    """Return sheets that cannot be conformed due to duplicate headers, with a rejection reason."""
    return (
        with_sheet_metadata(files_df)
        .filter("has_clash")
        .selectExpr(
            "sheet_id",
            "account_id",
            "file_name",
            "headers",
            f"'{DUPLICATE_HEADER_REASON}' AS reason",
        )
    )


def map_headers_to_columns(files_df: DataFrame) -> DataFrame:
    """Map each sheet's headers to canonical column names, leaving unknown headers unchanged."""
    canonical_name_sql = f"try_element_at(map_from_arrays({_CANONICAL_HEADERS_SQL}, array({to_sql_literals(HEADERS)})), name)"
    return (
        files_df.selectExpr(
            "sheet_id", "posexplode(headers.name) AS (position, header)"
        )
        .withColumn("name", lower("header"))
        .selectExpr(
            "sheet_id",
            "position + 1 AS column_position",
            "header",
            f"coalesce({canonical_name_sql}, header) AS column_name",
            f"{canonical_name_sql} IS NOT NULL AS is_canonical",
        )
    )


def audit_headers(files_df: DataFrame) -> DataFrame:
    """List each sheet's missing canonical headers and unknown headers, and flag duplicates."""
    return (
        with_sheet_metadata(files_df)
        .withColumn(
            "missing",
            expr(f"sort_array(array_except({_CANONICAL_HEADERS_SQL}, names))"),
        )
        .selectExpr(
            "sheet_id",
            "account_id",
            "size(headers) AS n_headers",
            f"{len(HEADERS)} - size(missing) AS n_matched",
            "missing",
            f"filter(headers.name, h -> NOT array_contains({_CANONICAL_HEADERS_SQL}, lower(h))) AS unknown",
            "has_clash",
        )
    )


def _column_index_sql(name: str) -> str:
    """Build SQL for the first 0-based index of a canonical column in its sheet, or -1 if absent."""
    return f"int(array_position(names, '{HEADERS[name].lower()}')) - 1"


def _filter_columns(condition: str) -> Column:
    """Return (position, header, name, is_float_id) for each column `c` matching `condition`."""
    return expr(f"""
        filter(
            transform(headers, (h, i) -> struct(
                i AS position, h.name AS header, lower(h.name) AS name,
                h.kind <=> 'float' AND lower(h.name) RLIKE r'{ID_HEADER_PATTERN}' AS is_float_id)),
            c -> {condition})""")


def _repair_float_id(cell: Column, is_float_id: Column) -> Column:
    return when(is_float_id, normalize_numeric_id(cell)).otherwise(cell)


def _extract_text_columns(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Join rows to sheet metadata and extract each canonical column as raw text, null if absent."""
    layouts_df = files_df.selectExpr(
        "*", *(f"{_column_index_sql(n)} AS {n}_at" for n in EXPORT_COLUMNS)
    )
    return lookup(rows_df, layouts_df, ["sheet_id"], "inner").selectExpr(
        "*", *(f"get(cells, {name}_at) AS {name}" for name in EXPORT_COLUMNS)
    )


def complete_sheet_columns(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return rows with all canonical columns as strings, skipping sheets with duplicate headers.

    Float IDs are repaired. Non-null values from unknown columns are kept in the `extra` map.
    """
    layouts_df = (
        with_sheet_metadata(files_df)
        .filter("NOT has_clash")
        .selectExpr(
            "*",
            *(
                f"get(headers, {_column_index_sql(n)}).kind = 'float' AS {n}_float"
                for n in ID_COLUMNS
            ),
        )
        .withColumn(
            "unknown",
            _filter_columns(f"NOT array_contains({_CANONICAL_HEADERS_SQL}, c.name)"),
        )
    )
    repaired_ids = {
        name: _repair_float_id(expr(name), expr(f"{name}_float")) for name in ID_COLUMNS
    }
    unknown_cells = transform(
        "unknown",
        lambda c: _repair_float_id(get("cells", c["position"]), c["is_float_id"]),
    )
    extra = map_filter(
        map_from_arrays("unknown.name", unknown_cells), lambda _, cell: cell.isNotNull()
    )
    return (
        _extract_text_columns(layouts_df, rows_df)
        .withColumns({**repaired_ids, "extra": extra})
        .selectExpr(
            "sheet_id",
            "source_row",
            *SNAPSHOT_KEY,
            *EXPORT_COLUMNS,
            "extra",
            "file_name AS source_file",
            "arrived_at AS loaded_at",
        )
    )


def cast_numeric_columns(rows_df: DataFrame) -> DataFrame:
    """Cast the canonical numeric columns from strings. Unparseable values become null."""
    parsers = {
        name: _PARSERS[dtype]
        for name, dtype in COLUMN_TYPES.items()
        if dtype in _PARSERS
    }
    return rows_df.withColumns({name: parse(name) for name, parse in parsers.items()})


def conform_sheets(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Conform sheets with unique headers to the typed canonical schema, including `report_date`."""
    return cast_numeric_columns(complete_sheet_columns(files_df, rows_df))


def history_rows(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return conformed rows in the history schema, with `sheet_id` renamed to `source_id`."""
    return conform_sheets(files_df, rows_df).withColumnRenamed("sheet_id", "source_id")


def extract_id_cells(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return raw and repaired values for non-null cells in every ID column, canonical or not."""
    id_columns = _filter_columns(f"c.name RLIKE r'{ID_HEADER_PATTERN}'").alias(
        "id_columns"
    )
    return (
        lookup(rows_df, files_df.select("sheet_id", id_columns), ["sheet_id"], "inner")
        .select("sheet_id", "source_row", "cells", inline("id_columns"))
        .withColumn("raw_value", expr("get(cells, position)"))
        .filter("raw_value IS NOT NULL")
        .select(
            "sheet_id",
            "source_row",
            expr("position + 1 AS column_position"),
            "header",
            "raw_value",
            _repair_float_id(col("raw_value"), col("is_float_id")).alias("repaired"),
        )
    )


def preview_ids(files_df: DataFrame, rows_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the IDs in each sheet's first `limit` rows to spot-check that they were read intact."""
    first_rows_df = top_n_per_key(rows_df, ["sheet_id"], ["source_row"], limit).drop(
        "position"
    )
    return complete_sheet_columns(files_df, first_rows_df).select(
        "sheet_id", "source_row", *ID_COLUMNS
    )


def audit_metric_casts(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Count null, parsed and unparseable cells per sheet and metric, and sum the parsed values."""
    parsed_values = {
        f"{name}_value": _PARSERS[COLUMN_TYPES[name]](name) for name in METRICS
    }
    audit_exprs = (
        expr(f"""struct(
            count(*) - count({name}) AS n_absent,
            count({name}_value) AS n_parsed,
            count({name}) - count({name}_value) AS n_bad,
            coalesce(sum(double({name}_value)), 0) AS total) AS {name}""")
        for name in METRICS
    )
    return (
        _extract_text_columns(with_sheet_metadata(files_df), rows_df)
        .withColumns(parsed_values)
        .groupBy("sheet_id")
        .agg(*audit_exprs)
        .unpivot("sheet_id", list(METRICS), "metric", "audit")
        .select("sheet_id", "metric", "audit.*")
    )
