"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def touch(spark: SparkSession, location: str) -> None:
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Use only on scratch directories created by this run."""
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, True)
