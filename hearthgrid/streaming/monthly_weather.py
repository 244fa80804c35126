"""Incrementally update monthly weather indices from daily reports, late data and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.functions.dates import trunc_to_month
from hearthgrid.operators import weather
from hearthgrid.sources.datasets import DATASET_COLUMN, get_dataset_names
from hearthgrid.sources.keyed import KeyedTable
from hearthgrid.sources.tables import columns_ddl
from hearthgrid.streaming.batches import bucket_column, start_stream
from hearthgrid.variables import CELL_MONTH_KEY

INDICES = ["haz_t", "haz_txx", "haz_tx35", "haz_r", "haz_rx1day"]
DAY_FIELDS = ["obs_date", "received_at", "t", "tx", "r"]
COLUMNS = f"""
    h3_5 string, timestamp date, n_days int, {columns_ddl(INDICES, "double")},
    days array<struct<obs_date: date, received_at: timestamp, t: double, tx: double, r: double>>"""


class MonthlyWeather:
    """Maintains one row per cell and month, partitioned into datasets by month and cell bucket.

    Reports can arrive arbitrarily late, so a watermark could never evict state from a state store.
    State is kept in the table instead: each row stores the latest report for each of up to 31 days.
    This lets a revision lower a maximum, and a batch reads and rewrites only the affected datasets.
    """

    def __init__(self, spark: SparkSession, base_dir: str, buckets: int | None = None):
        self.folder = base_dir
        self.bucket = bucket_column(spark, base_dir, buckets, "h3_5")
        self.months = KeyedTable(spark, f"{base_dir}/months", COLUMNS, CELL_MONTH_KEY)

    def start(self, reports: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over daily reports."""
        projected = reports.select("h3_5", *DAY_FIELDS)
        return start_stream(projected, self.add_batch, self.folder, interval)

    def add_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Upsert reports into monthly rows, keeping the latest regardless of order or duplicates."""
        dataset_name = F.concat_ws(
            "_", F.date_format("timestamp", "yyyy-MM"), self.bucket
        )
        changed_keys = reports.select(
            "h3_5", trunc_to_month("obs_date").alias("timestamp")
        )
        affected_datasets = get_dataset_names(
            changed_keys.withColumn(DATASET_COLUMN, dataset_name)
        )
        stored = self.months.read_for_update(affected_datasets)
        changed_keys = changed_keys.distinct()
        stored_reports = stored.join(changed_keys, CELL_MONTH_KEY, "left_semi").select(
            "h3_5", F.inline("days")
        )

        indices = (
            weather.temperature_indices()
            | weather.heat_indices()
            | weather.rain_indices()
        )
        agg_exprs = {name: indices[name] for name in INDICES}
        agg_exprs["days"] = F.sort_array(F.collect_list(F.struct(*DAY_FIELDS)))
        latest_reports = weather.get_latest_reports(stored_reports.unionByName(reports))
        updated = weather.by_month(
            latest_reports, agg_exprs, n_days="obs_date"
        ).withColumn(DATASET_COLUMN, dataset_name)
        unchanged = stored.join(changed_keys, CELL_MONTH_KEY, "left_anti")
        self.months.rewrite(unchanged.unionByName(updated), affected_datasets)

    def result(self) -> DataFrame:
        """Return the indices for every cell and month with at least one report."""
        return self.months.read().drop("days", DATASET_COLUMN)
