"""DataFrames of source files, either listed from a folder tree or already loaded into a table.

Spark's built-in listing hides names that start with `_` or `.`, its scan skips empty files and
fails on large ones, and both route every path through a single process. Folder trees are therefore
listed on executors using pyarrow file systems, which support local or mounted folders, HDFS, S3,
Google Cloud Storage and Azure.
"""

import posixpath
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthgrid.functions import names
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources import storage
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import create_local_df

register_pickle_by_value(__name__)

FILE_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, root string"
ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
FOLDERS_PER_TASK = 100


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `storage.qualify_path` to a pyarrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", root
    ).groups("")
    arrow_fs, base = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, base.rstrip("/") + path


def _list_folders(root: str, pattern: str, batches: Iterator[pa.RecordBatch]):
    arrow_fs, base = resolve_filesystem(root)
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        entries = [
            {
                "path": posixpath.join(folder, entry.base_name),
                "modified_at": entry.mtime,
                "size_bytes": entry.size,
                "is_folder": not entry.is_file,
            }
            for entry in arrow_fs.get_file_info(fs.FileSelector(f"{base}/{folder}"))
            if entry.type == fs.FileType.Directory
            or (entry.is_file and fnmatchcase(entry.base_name, pattern))
        ]
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively list files under `root` with relative `path`, `modified_at` and `size_bytes`.

    `pattern` is a glob on the file name and is the only filter applied. The tree is traversed
    breadth-first. File contents are not read; tasks that need them open `path` relative to `root`.
    """
    root = storage.qualify_path(spark, root)
    level_dfs = []
    folders_df = create_local_df(spark, [("",)], "path string")
    while n_folders := folders_df.count():
        partitioned_df = folders_df.repartition(
            n_folders // FOLDERS_PER_TASK + 1, "path"
        )
        task = partial(_list_folders, root, pattern)
        entries_df = materialize(
            partitioned_df.mapInArrow(task, from_arrow_schema(ENTRY_SCHEMA))
        )
        level_dfs.append(entries_df.where(~F.col("is_folder")).drop("is_folder"))
        folders_df = entries_df.where("is_folder").select("path")
    return reduce(DataFrame.union, level_dfs).withColumn("root", F.lit(root))


def file_size(files_df: DataFrame) -> Column:
    """Return the `size_bytes` column, falling back to the byte length of `content`."""
    size = (
        F.col("size_bytes")
        if "size_bytes" in files_df.columns
        else F.octet_length("content")
    )
    return size.cast("bigint").alias("size_bytes")


def filter_module_files(files_df: DataFrame) -> DataFrame:
    """Filter to files whose name fully matches the survey module naming convention."""
    return files_df.where(
        names.base_name(F.col("path")).rlike(names.MODULE_NAME_PATTERN)
    )


def build_module_manifest(files_df: DataFrame) -> DataFrame:
    """Return one row per survey module file, with its size and the fields parsed from its name."""
    path = F.col("path")
    name_parts = names.parse_module_name(names.base_name(path))
    return (
        filter_module_files(files_df)
        .withColumns(name_parts)
        .select(
            "path",
            names.folder_name(path).alias("folder"),
            *name_parts,
            names.survey_dataset_name().alias("dataset"),
            file_size(files_df),
        )
    )


def within_size_limit(max_bytes: int | None) -> Column:
    """Build a predicate for non-null sizes strictly below `max_bytes`; always true if no limit."""
    if max_bytes is None:
        return F.lit(True)
    return F.coalesce(F.col("size_bytes") < max_bytes, F.lit(False))
