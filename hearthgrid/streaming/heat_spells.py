"""Track heat spells per weather cell, updating them as late or revised daily reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.operators.weather import (
    HOT_DAY_THRESHOLD,
    aggregate_consecutive_runs,
    get_latest_reports,
)
from hearthgrid.sources.datasets import DATASET_COLUMN, get_dataset_names
from hearthgrid.sources.keyed import KeyedTable
from hearthgrid.sources.scratch import materialize, release
from hearthgrid.streaming.batches import bucket_column, start_stream
from hearthgrid.variables import CELL_DAY_KEY

MIN_SPELL_DAYS = 3

RUN_KEY = ["h3_5", "first_day"]
COLUMNS = """
    h3_5 string, first_day date, last_day date, n_days int, peak_tx double,
    days array<struct<obs_date: date, tx: double>>"""


def recompute_runs(runs_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Recompute the runs of hot days that overlap or adjoin each cell's changed date range.

    If a stored run's start date no longer begins a run, it is returned as a key-only tombstone.
    """
    bounds_df = changes_df.groupBy("h3_5").agg(
        F.date_sub(F.min("obs_date"), 1).alias("earliest"),
        F.date_add(F.max("obs_date"), 1).alias("latest"),
    )
    overlaps = (F.col("last_day") >= F.col("earliest")) & (
        F.col("first_day") <= F.col("latest")
    )
    affected_df = runs_df.join(bounds_df, "h3_5").where(overlaps)
    hot_days_df = (
        affected_df.select("h3_5", F.inline("days"))
        .join(changes_df, CELL_DAY_KEY, "left_anti")
        .unionByName(changes_df.where(F.col("tx") > HOT_DAY_THRESHOLD))
    )
    updates_df = aggregate_consecutive_runs(
        hot_days_df,
        F.unix_date("obs_date"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.max("tx").alias("peak_tx"),
        F.sort_array(F.collect_list(F.struct("obs_date", "tx"))).alias("days"),
    )
    return updates_df.join(affected_df.select(RUN_KEY), RUN_KEY, "full")


class HeatSpells:
    """Maintains runs of hot days and their daily highs, partitioned by cell bucket and start year.

    A stateful aggregation tracks the latest report per cell and day and emits the changed days.
    Only their buckets are read, and only overlapping or adjacent runs are recomputed. Runs too
    short to count as spells are also stored, since a late-arriving day may extend or merge them.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.folder = folder
        self.bucket = bucket_column(spark, folder, buckets, "h3_5")
        self.runs = KeyedTable(spark, f"{folder}/runs", COLUMNS, RUN_KEY)

    def start(
        self, reports_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over daily weather reports."""
        latest_df = get_latest_reports(
            reports_df.select(*CELL_DAY_KEY, "received_at", "tx")
        )
        changes_df = latest_df.select(*CELL_DAY_KEY, "tx")
        return start_stream(
            changes_df, self.add_batch, self.folder, interval, mode="update"
        )

    def add_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of changed daily highs, merging, splitting or deleting runs."""
        # The streaming aggregation only commits state for partitions that are fully consumed.
        changes_df = materialize(changes_df)
        prefixes = tuple(
            f"{bucket}_"
            for (bucket,) in changes_df.select(self.bucket).distinct().collect()
        )
        runs_df = self.runs.read_for_update(
            [n for n in self.runs.names() if n.startswith(prefixes)]
        )
        dataset = F.concat_ws("_", self.bucket, F.year("first_day"))
        updates_df = materialize(
            recompute_runs(runs_df, changes_df).withColumn(DATASET_COLUMN, dataset)
        )
        self.runs.upsert(
            updates_df, get_dataset_names(updates_df), removes=F.isnull("n_days")
        )
        release(changes_df, updates_df)

    def result(self, min_days: int = MIN_SPELL_DAYS) -> DataFrame:
        """Return the heat spells as of the latest micro-batch, including ongoing ones."""
        return (
            self.runs.read()
            .where(F.col("n_days") >= min_days)
            .drop("days", DATASET_COLUMN)
        )
