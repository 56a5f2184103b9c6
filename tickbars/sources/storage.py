"""Files of the shared storage, through the file system that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = _located(spark, path)
    return files.exists(at)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder, sorted; none if it does not exist."""
    files, at = _located(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(at)) if files.exists(at) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``."""
    files, at = _located(spark, path)
    files.create(at, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made earlier in the same run."""
    files, at = _located(spark, path)
    files.delete(at, True)


def move_own(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder that the caller has just written its final place, all of it at once."""
    files, at = _located(spark, path)
    final = _located(spark, target)[1]
    files.mkdirs(final.getParent())
    if not files.rename(at, final):
        raise OSError(f"could not move {path} to {target}")
