"""Read directory trees of daily Parquet snapshots whose schemas vary from file to file.

Spark's reader applies one schema to all files in a scan and fails on column type mismatches. Tasks
therefore read the files with Arrow and cast whole columns to strings, which Spark then parses like
the cells of any other export. See `sources.workbooks` for the format of `deliveries`.
"""

import datetime
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.operators.sheets import (
    DUPLICATE_HEADER_REASON,
    ID_HEADER_PATTERN,
    cast_numeric_columns,
)
from bidloom.runtime import checkpoint, repartition_by_key
from bidloom.schema import EXPORT_COLUMNS, HEADERS
from bidloom.sources.drop_folders import get_content_source

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000
_COLUMN_BY_HEADER = {header.lower(): name for name, header in HEADERS.items()}
_SUMMARY_SCHEMA = "n_rows bigint, report_date date, error string"
_ROW_SCHEMA = f"""source_row bigint, report_date date, {", ".join(f"{n} string" for n in EXPORT_COLUMNS)},
    extra map<string, string>"""

Batches = Iterator[dict[str, pa.Array | list]]


def _format_floats(numbers: pa.Array, is_id: bool) -> pa.Array:
    """Format floats without an exponent or trailing `.0`. IDs are truncated to 64-bit integers."""
    truncated = pc.trunc(pc.if_else(pc.less(pc.abs(numbers), 2.0**63), numbers, None))
    integer_text = truncated.cast(pa.int64(), safe=False).cast(pa.string())
    if is_id:
        return integer_text
    text = pc.if_else(pc.is_finite(numbers), numbers, None).cast(pa.string())
    text = pc.if_else(pc.equal(truncated, numbers).fill_null(False), integer_text, text)
    has_exponent = pc.match_substring(text, "e").fill_null(False)
    fixed_point = [
        format(Decimal(number), "f") for number in text.filter(has_exponent).to_pylist()
    ]
    return pc.replace_with_mask(text, has_exponent, pa.array(fixed_point, pa.string()))


def _is_string_type(data_type: pa.DataType) -> bool:
    return data_type in (pa.string(), pa.large_string(), pa.string_view())


def _cast_to_string(header: str, column: pa.Array) -> pa.Array:
    """Cast string and numeric columns, and any castable unknown column, to strings; null the rest."""
    data_type = column.type
    if pa.types.is_floating(data_type):
        return _format_floats(
            column.cast(pa.float64()), bool(re.search(ID_HEADER_PATTERN, header))
        )
    is_number = pa.types.is_integer(data_type) or pa.types.is_decimal(data_type)
    if is_number or _is_string_type(data_type) or header not in _COLUMN_BY_HEADER:
        try:
            return column.cast(pa.string())
        except pa.ArrowException:
            pass
    return pa.nulls(len(column), pa.string())


def _parse_iso_date(text: str) -> datetime.date | None:
    try:
        date = datetime.date.fromisoformat(text)
    except ValueError:
        return None
    return date if date.isoformat() == text else None


def _cast_to_date(column: pa.Array) -> pa.Array:
    """Cast dates, timestamps (in UTC) and valid yyyy-MM-dd strings to dates; null the rest."""
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp(column.type.unit)).cast(pa.date32())
    if pa.types.is_date(column.type):
        return column.cast(pa.date32(), safe=False)
    if _is_string_type(column.type):
        encoded = column.cast(pa.string()).dictionary_encode()
        dates = pa.array(
            map(_parse_iso_date, encoded.dictionary.to_pylist()), pa.date32()
        )
        return dates.take(encoded.indices)
    return pa.nulls(len(column), pa.date32())


def _read_column_batches(
    content: bytes,
) -> Iterator[tuple[pa.Array, dict[str, pa.Array]]]:
    """Yield each batch of a file as (report dates, other columns keyed by lowercase name)."""
    file = parquet.ParquetFile(pa.BufferReader(content))
    headers = [header.lower() for header in file.schema_arrow.names]
    if len(set(headers)) < len(headers):
        raise ValueError(DUPLICATE_HEADER_REASON)
    for batch in file.iter_batches(_BATCH_ROWS, use_threads=False):
        batch.validate(full=True)
        decoded = (
            c.dictionary_decode() if pa.types.is_dictionary(c.type) else c
            for c in batch
        )
        columns = dict(zip(headers, decoded))
        yield _cast_to_date(columns.pop("report date", pa.nulls(len(batch)))), columns


def _summarize_file(open_file: Callable[[], bytes]) -> Batches:
    """Summarize a file, scanning all of it to detect corruption before any row is used."""
    n_rows, dates, content = 0, set(), None
    try:
        for batch_dates, _ in _read_column_batches(content := open_file()):
            n_rows += len(batch_dates)
            dates.update(batch_dates.view(pa.int32()).unique().to_pylist())
    except Exception as error:
        # Outages and out-of-memory errors don't imply a bad file, so re-raise to retry the task.
        is_outage = content is None and not isinstance(
            error, FileNotFoundError | PermissionError
        )
        if is_outage or isinstance(error, MemoryError):
            raise
        yield {"error": [f"{type(error).__name__}: {error}"]}
    else:
        yield {
            "n_rows": [n_rows],
            "report_date": [dates.pop() if len(dates) == 1 else None],
        }


def _build_non_null_map(columns: dict[str, pa.Array], n_rows: int) -> pa.MapArray:
    """Build a map of column name to string value for each row, omitting nulls."""
    cells = pa.chunked_array(columns.values(), pa.string()).combine_chunks()
    non_null_mask = (
        cells.is_valid().to_numpy(zero_copy_only=False).reshape(len(columns), n_rows)
    )
    row_indices, col_indices = np.nonzero(non_null_mask.T)
    offsets = pa.array(np.searchsorted(row_indices, np.arange(n_rows + 1)), pa.int32())
    names = pa.array(list(columns), pa.string()).take(col_indices)
    return pa.MapArray.from_arrays(
        offsets, names, cells.take(col_indices * n_rows + row_indices)
    )


def _rows(open_file: Callable[[], bytes]) -> Batches:
    start_row = 1
    for dates, columns in _read_column_batches(open_file()):
        string_columns = {
            header: _cast_to_string(header, column)
            for header, column in columns.items()
        }
        extra_columns = {
            header: text
            for header, text in string_columns.items()
            if header not in _COLUMN_BY_HEADER
        }
        yield {
            "source_row": np.arange(start_row, start_row + len(dates)),
            "report_date": dates,
            "extra": _build_non_null_map(extra_columns, len(dates)),
            **{
                _COLUMN_BY_HEADER[header]: text
                for header, text in string_columns.items()
                if header in _COLUMN_BY_HEADER
            },
        }
        start_row += len(dates)


def _read_files(
    deliveries: DataFrame,
    passthrough_columns: list[str],
    read_file: Callable[..., Batches],
    ddl: str,
) -> DataFrame:
    """Apply `read_file` to each file and attach `passthrough_columns`. Missing columns are null."""
    source_column, load_content = get_content_source(deliveries)
    spark_schema = StructType(
        [*deliveries.select(passthrough_columns).schema, *StructType.fromDDL(ddl)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for columns in read_file(
                partial(load_content, file[source_column].as_py())
            ):
                n_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                file_columns = {
                    name: pa.repeat(file[name], n_rows) for name in passthrough_columns
                }
                yield pa.RecordBatch.from_pydict(
                    null_columns | file_columns | columns, arrow_schema
                )

    return repartition_by_key(
        deliveries.select(*passthrough_columns, source_column), "file_id"
    ).mapInArrow(read_partition, spark_schema)


def inspect_snapshots(deliveries: DataFrame) -> DataFrame:
    """Return each `.parquet` file with its `n_rows` and, if all rows share one, its `report_date`.

    `file_name` is the path relative to the account's directory. Unreadable files have an `error`.
    """
    files = deliveries.where("endswith(file_name, '.parquet')").withColumn(
        "file_name", expr("concat_ws('/', nullif(folder, ''), file_name)")
    )
    metadata_columns = ["file_id", "account_id", "file_name", "arrived_at"]
    return checkpoint(
        _read_files(files, metadata_columns, _summarize_file, _SUMMARY_SCHEMA)
    )


def read_snapshot_rows(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Read the inspected `files` into typed rows in the history schema, skipping unreadable files."""
    sources = deliveries.select("file_id", get_content_source(deliveries)[0])
    readable_files = files.where("error IS NULL").join(sources, "file_id")
    lineage = {
        "file_id": "source_id",
        "file_name": "source_file",
        "arrived_at": "loaded_at",
    }
    rows = _read_files(readable_files, [*lineage, "account_id"], _rows, _ROW_SCHEMA)
    return cast_numeric_columns(rows).withColumnsRenamed(lineage)
