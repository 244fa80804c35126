"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthgrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/hearthgrid-{app_id}/{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder at a `new_scratch_path` that is deleted when the application exits."""
    folder = new_scratch_path(spark, "temporary")
    storage.make_temp_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so downstream joins can choose between a broadcast and a shuffle.
    Set `rows_per_file` for very large rows to limit how many a writer or reader holds in memory.
    """
    path = create_temp_folder(rows.sparkSession)
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).parquet(path, mode="append")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            storage.delete_temp_folder(df.sparkSession, folder)
