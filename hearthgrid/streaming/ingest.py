"""Ingest person modules as they land in an inbox."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.operators import deliveries
from hearthgrid.operators.persons import is_complete
from hearthgrid.session import run_concurrently
from hearthgrid.sources import stata
from hearthgrid.streaming.batches import BatchLog, start_stream

PERSON_SCHEMA = ", ".join(
    ["path string", "obs_no bigint", *map(" ".join, deliveries.PERSON_TYPES.items())]
)


class ModuleIngest:
    """Ingests each new person module into `persons` exactly once, or records it in `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.persons = BatchLog(spark, f"{folder}/persons", PERSON_SCHEMA)
        self.ingested = BatchLog(
            spark, f"{folder}/ingested", "path string, n_obs bigint"
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", "path string, reason string"
        )

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of files with `path` and `content` columns."""
        return start_stream(files_df, self.add_batch, self.folder, interval)

    def add_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch of files once and write to all three output tables."""
        chunks_df = deliveries.decode_persons(files_df).persist()
        readable_df = (
            stata.file_states(chunks_df).where(F.isnull("error")).drop("error")
        )
        try:
            self.persons.add(deliveries.person_rows(chunks_df), batch_id)
            unreadable_df = deliveries.unreadable_files(chunks_df).hint("rebalance")
            run_concurrently(
                self.spark,
                [
                    partial(self.ingested.add, readable_df, batch_id),
                    partial(self.quarantine.add, unreadable_df, batch_id),
                ],
            )
        finally:
            chunks_df.unpersist()

    def result(self) -> DataFrame:
        """Return each module's state, row count, and the count and population of complete rows."""
        states_df = (
            self.ingested.read()
            .select("path", F.lit("ingested").alias("state"))
            .union(self.quarantine.read().select("path", F.lit("quarantined")))
        )
        totals_df = (
            self.persons.read()
            .groupBy("path")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_complete()).alias("n_complete"),
                F.sum(F.when(is_complete(), F.col("weight"))).alias("population"),
            )
        )
        return states_df.join(totals_df, "path", "left").fillna(
            0, ["n_rows", "n_complete"]
        )
