"""Small file-system calls through Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    jpath, fs = _path_and_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder; False when the target already exists or the rename fails."""
    src, fs = _path_and_fs(spark, source)
    dst, _ = _path_and_fs(spark, target)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def mkdirs(spark: SparkSession, path: str) -> None:
    jpath, fs = _path_and_fs(spark, path)
    fs.mkdirs(jpath)


def delete(spark: SparkSession, path: str) -> None:
    jpath, fs = _path_and_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    jpath, fs = _path_and_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jpath, fs = _path_and_fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    jpath, fs = _path_and_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())
