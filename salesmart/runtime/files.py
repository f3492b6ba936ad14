"""Hadoop FileSystem helpers for small control files on HDFS, object storage or local disk."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/salesmart-{uuid.uuid4().hex}"
        self._system, self._made = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".pending-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return
    if not overwrite:
        fs.delete(temp_path, False)
        raise FileExistsError(path)
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_hadoop_class(spark, "Path")(destination)):
        raise OSError(f"could not move {source} to {destination}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{name}")
