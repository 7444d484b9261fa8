"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession

# For Parquet files that are mostly UUIDs or JSON. Snappy, the default, cannot compress hex digits.
HIGH_COMPRESSION_CODEC = "zstd"
HIGH_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": HIGH_COMPRESSION_CODEC
}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def unique_attempt_options() -> dict[str, int]:
    """Return write options that make an append commit only its own files.

    Hadoop's output committer commits every completed task under the job's application attempt ID,
    which is 0 for all Spark jobs. A unique ID prevents an append from committing orphaned output
    from a killed job.
    """
    return {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to ``path`` without committing other jobs' output."""
    writer.options(**unique_attempt_options()).mode("append").parquet(path)


def create_file(
    spark: SparkSession, path: str, content: bytes, update: bool = False
) -> None:
    """Create a small file. If the path exists, overwrite it when ``update`` is set, else fail."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, update)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    create_file(spark, temp_path, text.encode())
    rename_file(spark, temp_path, path)


def update_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file. Not atomic: a crash can leave it truncated."""
    create_file(spark, path, text.encode(), update=True)


def rename_file(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_text_file_if_exists(spark: SparkSession, path: str) -> str | None:
    """Read a text file, or return None if it is missing or concurrently renamed by another job."""
    try:
        return read_text_file(spark, path) if exists(spark, path) else None
    except Py4JJavaError:
        if exists(spark, path):
            raise
        return None


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}.{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
