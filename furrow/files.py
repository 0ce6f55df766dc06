"""Listing and renaming in any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _hadoop_path(spark, src)
    _, d = _hadoop_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _hadoop_path(spark, path)
    fs.setTimes(p, millis, -1)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_path(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small one-line text file, replacing it if present."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def glob_parents(spark: SparkSession, pattern: str) -> set[str]:
    """Names of the folders holding a file that matches ``pattern`` (one listing call)."""
    fs, p = _hadoop_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return set()
    return {s.getPath().getParent().getName() for s in found}
