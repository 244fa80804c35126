"""A Parquet table that supports upserts by key."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthgrid.sources import storage
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    DatasetFolder,
    repartition_by_dataset,
)


class KeyedTable:
    """Plain Parquet datasets with one row per key. Concurrent writers are not supported.

    An upsert rewrites only the affected datasets. Their new contents are staged in a write-ahead
    journal, so the rows being overwritten are never the only copy. If a commit is interrupted, the
    next writer completes it by replaying the journal.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, keys: list[str]):
        self.spark = spark
        self.schema = StructType.fromDDL(f"{columns}, {DATASET_COLUMN} string")
        self.keys = keys
        self.folder = DatasetFolder(spark, path)
        self._journal = DatasetFolder(spark, f"{path}/_journal/rows")
        self._pending = f"{path}/_journal/pending"

    def read(self) -> DataFrame:
        """Read all rows. This has no side effects, so it may be called during a write."""
        return self.folder.read(self.schema)

    def read_for_update(self, dataset_names: list[str] | None = None) -> DataFrame:
        """Recover any interrupted commit, then read the named datasets (default: all)."""
        self._apply_journal()
        return self.folder.read(self.schema, dataset_names)

    def names(self) -> list[str]:
        """Recover any interrupted commit, then list the stored dataset names."""
        self._apply_journal()
        return list(self.folder.paths())

    def upsert(
        self, df: DataFrame, dataset_names: list[str], removes: Column | bool = False
    ) -> None:
        """Upsert `df`, replacing rows with matching keys and inserting the rest.

        `dataset_names` must include every target dataset and any that an updated row moves out of.
        Rows that match the `removes` predicate delete their key from the table.
        """
        unchanged_df = self.read_for_update(dataset_names).join(
            df, self.keys, "left_anti"
        )
        self.rewrite(unchanged_df.unionByName(df.where(~F.lit(removes))), dataset_names)

    def rewrite(self, df: DataFrame, dataset_names: list[str]) -> None:
        """Overwrite the named datasets with `df`, which may be derived from this table."""
        if not dataset_names:
            return
        self._apply_journal()
        partitioned_df = repartition_by_dataset(df.select(self.schema.names))
        writer = partitioned_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._journal.path, mode="overwrite", partitionBy=DATASET_COLUMN)
        storage.write_text(self.spark, self._pending, json.dumps(dataset_names))
        self._apply_journal()

    def _apply_journal(self) -> None:
        try:
            dataset_names = set(
                json.loads(storage.read_text(self.spark, self._pending))
            )
        except json.JSONDecodeError:
            # A missing, empty or partially written marker means no commit is in progress.
            return
        self.folder.replace(self._journal.read(self.schema))
        self.folder.clear(dataset_names - self._journal.paths().keys(), self.schema)
        storage.write_text(self.spark, self._pending, "")
