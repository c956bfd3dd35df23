"""File-system questions about table paths, through the cluster's Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``(file_system, path)`` for ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = hadoop_path(spark, source)
    _, dst = hadoop_path(spark, target)
    return bool(fs.rename(src, dst))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``."""
    fs, hpath = hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    fs, hpath = hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; it must not exist yet."""
    staged = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    fs, hpath = hadoop_path(spark, staged)
    stream = fs.create(hpath)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if path_exists(spark, path) or not rename(spark, staged, path):
        raise OSError(f"could not move {staged} to {path}")
