"""Shared helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.sources import storage
from hearthgrid.sources.datasets import DATASET_COLUMN, DatasetFolder
from hearthgrid.sources.tables import SCHEMAS

BYTES_PER_BATCH = 16 * 1024**3
NUM_BUCKETS = 8


def read_table_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using an input table's schema.

    Files beyond the `bytes_per_batch` limit are deferred to the next micro-batch. A single file
    larger than the limit gets its own micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def bucket_column(
    spark: SparkSession, folder: str, n_buckets: int | None, *keys: str
) -> Column:
    """Return the hash bucket of `keys`. The first run on a job's folder fixes the bucket count."""
    marker_path = f"{folder}/_buckets"
    if not (stored_count := storage.read_text(spark, marker_path)):
        storage.write_text(
            spark, marker_path, stored_count := str(n_buckets or NUM_BUCKETS)
        )
    if n_buckets not in (None, int(stored_count)):
        raise ValueError(
            f"{folder} is stored in {stored_count} buckets, not {n_buckets}."
        )
    return F.pmod(F.xxhash64(*keys), int(stored_count))


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing to `<folder>/checkpoint`.

    With a trigger `interval` such as "5 minutes", the query runs until stopped. Without one, it
    processes the available data and terminates. On restart, Spark replays the unfinished batch
    with the same rows and batch ID, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/checkpoint")


class BatchLog:
    """A table with one dataset per batch and bucket. A replayed batch overwrites its datasets."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = DatasetFolder(spark, path)
        self.schema = schema

    def _read(self, predicate: Callable[[int, int], bool]) -> DataFrame:
        names = {
            name
            for name in self.folder.paths()
            if predicate(*map(int, name.split("_")))
        }
        return self.folder.read(self.schema, names)

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        bucket: Column | int = 0,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Write a micro-batch, optionally sorted by `order` within each file, and read it back."""
        out_df = df.withColumn(
            DATASET_COLUMN, F.concat_ws("_", F.lit(batch_id), F.lit(bucket))
        )
        self.folder.replace(
            out_df.sortWithinPartitions(DATASET_COLUMN, *order) if order else out_df
        )
        return self._read(lambda stored_id, _: stored_id == batch_id)

    def read_before(self, batch_id: int, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets from all batches before `batch_id`."""
        return self._read(
            lambda stored_id, bucket: stored_id < batch_id and bucket in buckets
        )

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self.folder.read(self.schema)
