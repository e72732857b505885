"""Small file-system operations through the cluster's Hadoop file system.

Paths may be local, HDFS or object-store URIs; everything goes through the same
``FileSystem`` the Spark readers and writers use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a Hadoop glob pattern."""
    fs, p = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [])


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files written by a Spark job into ``path``: hidden and marker files excluded."""
    fs, p = _fs_and_path(spark, path)
    out = []
    for s in fs.listStatus(p):
        name = str(s.getPath().getName())
        if s.isFile() and not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it exists.  Readers never see a partial file:
    the content goes to a hidden sibling first and is renamed into place."""
    fs, final = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), "." + final.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
