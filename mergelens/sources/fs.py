"""Small file-system helpers on the Hadoop API the cluster already uses.

They work for any scheme Spark can read (local, HDFS, object stores) because
they go through the same Hadoop ``FileSystem`` as the readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Sizes and modification times of every file under a path, as text.

    Used to tell whether saved artifacts were built from the same input.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return f"{path}:missing"
    parts = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return f"{path}|" + ",".join(sorted(parts))
