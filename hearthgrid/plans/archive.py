"""The monthly weather archive, updated incrementally from the daily feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators.weather import aggregate_complete_months
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    repartition_by_dataset,
    get_dataset_names,
)
from hearthgrid.sources.keyed import KeyedTable
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import SCHEMAS
from hearthgrid.variables import CELL_MONTH_KEY

YEARS_PER_DATASET = 10


class MonthlyArchive:
    """A weather table with one row per cell and month, partitioned by country and year range.

    New months fall in the latest range, so a merge leaves earlier ranges untouched. `origin`
    records whether a row came from the initial load (kept) or from the feed (replaced, inserted).
    """

    def __init__(
        self, spark: SparkSession, path: str, years_per_dataset: int = YEARS_PER_DATASET
    ):
        schema = f"{SCHEMAS['weather_monthly']}, origin string"
        self.table = KeyedTable(spark, path, schema, CELL_MONTH_KEY)
        first_year = F.year("timestamp") - F.pmod(
            F.year("timestamp"), years_per_dataset
        )
        self._dataset = F.concat_ws("_", "code", first_year)

    def read(self) -> DataFrame:
        """Read the full archive."""
        return self.table.read().drop(DATASET_COLUMN)

    def start(self, monthly_df: DataFrame) -> None:
        """Initialize the archive with deduplicated monthly data, skipping existing datasets."""
        existing_datasets = list(self.table.folder.paths())
        deduplicated_df = monthly_df.where(
            ~self._dataset.isin(existing_datasets)
        ).distinct()
        output_df = deduplicated_df.withColumns(
            {"origin": F.lit("kept"), DATASET_COLUMN: self._dataset}
        )
        self.table.folder.replace(
            repartition_by_dataset(output_df.select(self.table.schema.names))
        )

    def merge(self, daily_reports: DataFrame) -> None:
        """Upsert the complete months from the daily feed. The merge is idempotent."""
        complete_months = materialize(
            aggregate_complete_months(daily_reports)
        ).withColumn(DATASET_COLUMN, self._dataset)
        (min_timestamp,) = complete_months.agg(F.min("timestamp")).first()
        recent_df = self.table.read_for_update().where(
            F.col("timestamp") >= F.lit(min_timestamp)
        )
        existing_df = recent_df.select(
            *CELL_MONTH_KEY, "origin", F.col(DATASET_COLUMN).alias("stored_in")
        )
        origin = F.when(F.col("origin") != "inserted", "replaced").otherwise("inserted")
        updates_df = complete_months.join(
            existing_df, CELL_MONTH_KEY, "left"
        ).withColumn("origin", origin)
        # The feed may reassign a cell to another country, which affects both datasets.
        affected_datasets = updates_df.select(
            F.explode(F.array(DATASET_COLUMN, "stored_in")).alias(DATASET_COLUMN)
        ).dropna()
        self.table.upsert(
            updates_df.drop("stored_in"), get_dataset_names(affected_datasets)
        )
