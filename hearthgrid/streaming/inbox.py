"""A streaming source that discovers new files in a folder tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.sources import storage
from hearthgrid.sources.files import FILE_SCHEMA, list_files

FILES_PER_BATCH = 10_000


class Inbox:
    """Records each new path under `root` once in the Parquet table `log`, which can be streamed.

    Unlike Spark's built-in file source, this includes empty files and folders such as `_resent`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        log: str,
        pattern: str = "*",
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.root = root
        self.log = log
        self.pattern = pattern
        self.files_per_batch = files_per_batch

    def note_arrivals(self) -> None:
        """Scan the folder tree and append newly discovered files to the log."""
        files_df = list_files(self.spark, self.root, self.pattern)
        if storage.exists(self.spark, self.log):
            logged_df = self.spark.read.schema(FILE_SCHEMA).parquet(self.log)
            files_df = files_df.join(logged_df, "path", "left_anti")
            if files_df.isEmpty():
                return
        writer = files_df.hint("rebalance").write.option(
            "maxRecordsPerFile", self.files_per_batch
        )
        writer.parquet(self.log, mode="append")

    def stream(self) -> DataFrame:
        """Record new files, then stream the log. A backlog is split across micro-batches."""
        self.note_arrivals()
        reader = self.spark.readStream.schema(FILE_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self.log)

    def keep_noting(self, interval: str) -> StreamingQuery:
        """Poll for new files at an interval such as "5 minutes" until the query is stopped."""
        rate_df = self.spark.readStream.format("rate").load()
        writer = rate_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.note_arrivals()
        )
        return writer.trigger(processingTime=interval).start()
