"""List and read the workbooks that advertisers deliver to their drop folders.

    <root>/<account id>/queue/<name>         dated exports to import
    <root>/<account id>/input/report.xlsx    the undated fallback

An uploader that assigns delivery IDs may put each file in a `delivery=<file id>` subfolder so that
names can be reused. It may also maintain a delivery log, `<root>/deliveries.parquet`, with
`file_id`, `folder`, `file_name` and `arrived_at`. The log overrides file system metadata, because
file systems may restrict names and object stores reset the modification time on every copy.

Executors list and open the files through Arrow file systems. Spark's `binaryFile` source would
hold every path on the driver, and it skips empty files and names that begin with `_`, which a
manifest must report. The streaming reader still uses it because it tracks processed files.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, unix_micros

from bidloom.runtime import checkpoint
from bidloom.sources.files import (
    BATCH_BYTES,
    qualify_path,
    exists,
    create_file_stream_reader,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUEUE_FOLDER = "queue"
INPUT_FOLDER = "input"
FALLBACK_NAME = "report.xlsx"
DELIVERY_LOG = "deliveries.parquet"

_LOG_SCHEMA = (
    "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz"
)
_ITEM_SCHEMA = "path string, micros bigint, length bigint"
_ITEMS_PER_BATCH = 10_000

# Captures the account ID, folder, delivery ID and file name from a path relative to the root.
_DELIVERY_PATH_PATTERN = (
    r"(?s)\A/(-?[0-9]+)/(?:(.+?)/)??(?:delivery=(-?[0-9]+)/)?([^/]+)\z"
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + path


def _list_items(uri: str, levels: int | None) -> Iterator[dict]:
    """List a directory up to `levels` deep (unlimited if None). Directories have no `length`."""
    filesystem, dir_path = resolve_filesystem(uri)
    for info in filesystem.get_file_info(
        fs.FileSelector(dir_path, recursive=levels is None)
    ):
        path = uri + info.path.removeprefix(dir_path)
        if info.is_file:
            yield {"path": path, "micros": info.mtime_ns // 1000, "length": info.size}
        elif levels == 1:
            yield {"path": path}
        elif levels:
            yield from _list_items(path, levels - 1)


def _expand_folders(
    batches: Iterable[pa.RecordBatch], levels: int | None
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its contents, passing file rows through unchanged."""
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        dir_uris = batch["path"].filter(batch["length"].is_null()).to_pylist()
        for items in batched(
            (item for uri in dir_uris for item in _list_items(uri, levels)),
            _ITEMS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(items), batch.schema)


def read_file(uri: str) -> bytes:
    """Read the file at `uri` as bytes."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()


def get_content_source(deliveries_df: DataFrame) -> tuple[str, Callable[..., bytes]]:
    """Return the source column (`path` or `content`) and a function that loads bytes from it."""
    return (
        ("path", read_file) if "path" in deliveries_df.columns else ("content", bytes)
    )


def _parse_delivery_paths(
    files_df: DataFrame, root: str, source_column: str
) -> DataFrame:
    """Parse delivery metadata from file paths. An overwritten file counts as a new delivery."""
    account_expr, folder_expr, file_id_expr, name_expr = (
        f"regexp_extract(substr(path, {len(root) + 1}), r'{_DELIVERY_PATH_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    return files_df.selectExpr(
        f"coalesce(try_cast({file_id_expr} AS bigint), xxhash64(path, micros, length)) AS file_id",
        f"try_cast({account_expr} AS bigint) AS account_id",
        f"{folder_expr} AS folder",
        f"{name_expr} AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + micros * INTERVAL 1 MICROSECOND AS arrived_at",
        source_column,
    ).filter("account_id IS NOT NULL")


def _apply_delivery_log(deliveries_df: DataFrame, log_path: str) -> DataFrame:
    log_df = deliveries_df.sparkSession.read.schema(_LOG_SCHEMA).parquet(log_path)
    overrides = {name: coalesce(f"logged.{name}", name) for name in log_df.columns}
    deduped_log_df = log_df.groupBy("file_id").agg(F.max(struct("*")).alias("logged"))
    return (
        deliveries_df.join(deduped_log_df, "file_id", "left")
        .withColumns(overrides)
        .drop("logged")
    )


def list_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """List every account's files with their `path`. Arrival time defaults to modification time.

    The listing is distributed across tasks, first by account and then by nested subfolder.
    """
    root = qualify_path(spark, str(root))
    n_partitions = spark.sparkContext.defaultParallelism
    null_columns = (
        lit(None).cast("bigint").alias(name) for name in ("micros", "length")
    )
    listing_df = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), *null_columns
    )
    listing_df = listing_df.mapInArrow(partial(_expand_folders, levels=1), _ITEM_SCHEMA)
    for levels in (2, None):
        listing_df = listing_df.repartition(n_partitions, "path").mapInArrow(
            partial(_expand_folders, levels=levels), _ITEM_SCHEMA
        )
    deliveries_df = _parse_delivery_paths(listing_df, root, "path")
    log_path = f"{root}/{DELIVERY_LOG}"
    return checkpoint(
        _apply_delivery_log(deliveries_df, log_path)
        if exists(spark, log_path)
        else deliveries_df
    )


def stream_deliveries(
    spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the workbooks in the queue folders, including their `content`.

    Each path is processed once, so a correction needs a new name or delivery folder. The stream
    ignores the delivery log and skips empty files and names that begin with `_`.
    """
    root = qualify_path(spark, str(root))
    files_df = (
        create_file_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup="true", pathGlobFilter="*.xlsx")
        .load(f"{root}/*/{QUEUE_FOLDER}")
        .withColumn("micros", unix_micros("modificationTime"))
    )
    return _parse_delivery_paths(files_df, root, "content")
