"""Helpers for file streams, directory listings and small text files on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming file reader. Without ``files_per_batch``, each micro-batch reads all new files."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URL."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains anything besides hidden files, such as markers and uncommitted output."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return False
    entries = fs.listStatusIterator(jvm_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fail if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a temporary file and rename it to prevent partial reads. Raise ``FileExistsError`` if ``path`` exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path) or not fs.rename(hadoop_path(spark, temp_path)[1], jvm_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()
