"""Bulk reads and writes of named Parquet datasets, such as one per survey or country.

Datasets of the same kind are stored as `dataset=<name>` partitions of one folder, so a single Spark
job can write any number of them. Spark stages the files and commits each partition only after the
job succeeds, so executor loss or an interrupted run leaves no partially written dataset.
"""

from collections.abc import Collection, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthgrid.session import run_concurrently
from hearthgrid.sources import storage
from hearthgrid.sources.tables import create_local_df

DATASET_COLUMN = "dataset"


def get_dataset_names(rows: DataFrame) -> list[str]:
    """Collect the distinct dataset names. The result is small: one name per survey or country."""
    return sorted(
        row[DATASET_COLUMN] for row in rows.select(DATASET_COLUMN).distinct().collect()
    )


def repartition_by_dataset(rows: DataFrame) -> DataFrame:
    """Rebalance rows so a small dataset is written as one file and a large one by many tasks.

    This is unnecessary if the rows are already clustered by dataset.
    """
    return rows.hint("rebalance", DATASET_COLUMN)


class DatasetFolder:
    """A Parquet folder partitioned by the `key` column, with one partition per dataset."""

    def __init__(self, spark: SparkSession, path: str, key: str = DATASET_COLUMN):
        self.spark = spark
        self.path = path
        self.key = key

    def paths(self) -> dict[str, str]:
        """Map the name of each existing dataset to its partition path."""
        prefix = f"{self.key}="
        return {
            unquote(child.removeprefix(prefix)): f"{self.path}/{child}"
            for child in storage.children(self.spark, self.path)
            if child.startswith(prefix)
        }

    def files(self, names: Collection[str]) -> dict[str, set[str]]:
        """Map each existing dataset in `names` to its file names, which change on every write."""
        paths = self.paths().items()
        return {
            name: set(storage.children(self.spark, p))
            for name, p in paths
            if name in names
        }

    def read(
        self, schema: StructType | str, names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the named datasets (default: all) with `schema`, returning no rows if none exist."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [
            path
            for name, path in self.paths().items()
            if names is None or name in names
        ]
        if not paths:
            return create_local_df(self.spark, [], struct)
        df = (
            self.spark.read.schema(struct).option("basePath", self.path).parquet(*paths)
        )
        return df.to(struct.toNullable())

    def read_one(self, name: str) -> DataFrame:
        """Read a single dataset, inferring the schema from its files."""
        return self.spark.read.parquet(self.paths()[name])

    def row_counts(self, names: Collection[str] | None = None) -> DataFrame:
        """Return the name and row count (`n_rows`) of each non-empty dataset."""
        df = self.read(f"{self.key} string", names)
        return df.groupBy(self.key).agg(F.count("*").alias("n_rows"))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the datasets present in `rows`, using dynamic partition overwrite."""
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.key)

    def clear(self, names: Collection[str], schema: StructType) -> None:
        """Truncate the named datasets, skipping any that do not exist."""
        for name, path in self.paths().items() if names else ():
            if name in names:
                empty_df = create_local_df(self.spark, [], schema).drop(self.key)
                empty_df.write.parquet(path, mode="overwrite")


class ReplicatedDatasets:
    """Datasets of the same kind, replicated across multiple destinations."""

    def __init__(self, spark: SparkSession, destinations: Sequence[str], kind: str):
        if isinstance(destinations, str) or not destinations:
            raise ValueError("Give the destinations as a list of at least one folder.")
        if len({storage.qualify_path(spark, root) for root in destinations}) < len(
            destinations
        ):
            raise ValueError(f"A destination is named twice: {destinations}")
        self.spark = spark
        self.folders = [DatasetFolder(spark, f"{root}/{kind}") for root in destinations]
        self.first = self.folders[0]

    def published(self) -> set[str]:
        """Return the names of the datasets that exist in every destination."""
        return set.intersection(*(set(folder.paths()) for folder in self.folders))

    def replace(self, rows: DataFrame, names: Collection[str]) -> list[str]:
        """Write the named datasets to the first destination and replicate them to the others.

        Returns the names of the datasets that received rows. Only those are replicated.
        """
        if not names:
            return []
        old = self.first.files(names)
        self.first.replace(rows)
        written = [
            name
            for name, new in self.first.files(names).items()
            if new != old.get(name)
        ]
        df = self.first.read(rows.schema, written)
        run_concurrently(
            self.spark, (partial(replica.replace, df) for replica in self.folders[1:])
        )
        return written

    def report(self, written: Collection[str]) -> DataFrame:
        """Return each non-empty `dataset` with its `action` (written or kept) and `n_rows`."""
        action = F.when(F.col(DATASET_COLUMN).isin(list(written)), "written").otherwise(
            "kept"
        )
        return self.first.row_counts().select(
            DATASET_COLUMN, action.alias("action"), "n_rows"
        )


def publish_list(rows: DataFrame, destinations: Sequence[str], name: str) -> DataFrame:
    """Write a list of surveys or variables to `<destination>/<name>.parquet`, and read it back."""
    for destination in destinations:
        path = f"{destination}/{name}.parquet"
        rows.hint("rebalance").write.parquet(path, mode="overwrite")
        rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return rows


def read_list(
    spark: SparkSession, destination: str, name: str, schema: StructType
) -> DataFrame:
    """Read a list written by `publish_list`, or return an empty DataFrame if it does not exist."""
    path = f"{destination}/{name}.parquet"
    if not storage.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
