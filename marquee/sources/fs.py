"""Path checks on whatever file system a path names (local, HDFS, object stores), through the
Hadoop FileSystem client that Spark already carries."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker is there)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None if it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    source = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker), replacing any previous one."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)
