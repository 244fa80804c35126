"""Hadoop FileSystem helpers that work on any storage accessible to Spark."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_unpartitioned_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder whose first non-hidden entry is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries is not None and entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            return entry.isFile()
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small marker file, or return an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, matching how Spark reports file paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def make_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raise `FileExistsError` if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder early, but only if `make_temp_folder` created it in this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
