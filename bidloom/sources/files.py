"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader

from bidloom.runtime import changed_setting, observe_metric, new_work_dir

# Maximum bytes read per micro-batch, which also limits how much is reprocessed after a restart.
BATCH_BYTES = 256 * 1024**3

_MAX_OPEN_FILES = 4


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a small directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every session."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory for intermediate data and delete it on exit."""
    path = new_work_dir(spark, "scratch")
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age.

    Spark's default `maxFileAge` would skip files more than a week older than the newest one.
    """
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet dataset and read it back, failing if `path` already exists."""
    table.write.parquet(path, partitionBy=list(partition_by) or None)
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return written_df.selectExpr(*table.columns) if partition_by else written_df


def write_partitioned(table: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Call `write_table`, partitioning by a low-cardinality column (two or three values).

    Each task keeps one writer open per partition value and writes rows directly. By default it
    would first buffer all its rows to sort them by partition.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with changed_setting(table.sparkSession, config_key, str(_MAX_OPEN_FILES)):
        return write_table(table, path, [partition_column])


def write_unless_empty(table: DataFrame, path: str, **options) -> bool:
    """Write a new dataset and return whether it has rows, deleting the output if it is empty."""
    observed_df, get_row_count = observe_metric(table, count("*"))
    observed_df.write.mode("errorifexists").save(path, **options)
    if not get_row_count():
        filesystem, hadoop_path = _resolve_path(table.sparkSession, path)
        filesystem.delete(hadoop_path, True)
    return bool(get_row_count())
