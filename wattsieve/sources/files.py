"""Small-file I/O and path checks for any Hadoop-compatible file system."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wattsieve.errors import UnsafeOutputError

# Name prefixes of Spark's data files, checksums, marker files and staging directories.
SPARK_FILE_PREFIXES = ("part-", ".part-", "_", "._", ".spark-")
MAX_FILES_TO_STAT = 16
# Large pages let the codec compress the dates that repeat across meters.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.page.row.count.limit": "1000000",
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the entry names in a directory, non-recursively."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df``. A directory with many input files is counted in full."""
    paths_by_folder = defaultdict(list)
    total_bytes = 0
    for path in map(unquote, df.inputFiles()):
        paths_by_folder[path.rpartition("/")[0] + "/"].append(path)
    for folder, paths in paths_by_folder.items():
        for path in paths if len(paths) <= MAX_FILES_TO_STAT else [folder]:
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            total_bytes += file_system.getContentSummary(hadoop_path).getLength()
    return total_bytes


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``UnsafeOutputError`` if the paths are equal or one is nested under the other."""
    input_prefix, output_prefix = (
        resolve_hadoop_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (input_path, output_path)
    )
    if input_prefix.startswith(output_prefix) or output_prefix.startswith(input_prefix):
        raise UnsafeOutputError(
            f"writing {output_path} would change the input {input_path}"
        )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file with ``text``, creating parent directories as needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _contains_non_table_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds anything other than a complete or partially written table."""
    if not exists(spark, path):
        return False
    if is_file(spark, path):
        return True
    if exists(spark, f"{path}/_SUCCESS"):
        return False
    names = list_names(spark, path)
    return any(
        not name.startswith(SPARK_FILE_PREFIXES) and "=" not in name for name in names
    )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table at ``path``; raise if it holds other data."""
    if _contains_non_table_files(df.sparkSession, path):
        raise UnsafeOutputError(f"{path} exists and is not a table written by Spark")
    return df.write.mode("overwrite").options(
        path=str(path), partitionOverwriteMode="static"
    )
